"""Licence notices as they stand in files, wrapped over lines."""

from __future__ import annotations

import random

from gearlake.llm import licenses

BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
GPL = """ * This program is free software: you can redistribute it and/or modify
 *
 * it under the terms of the GNU General
 * Public License as published by the Free Software Foundation, either version 3"""


def test_wrapped_notices_are_found(spark):
    filler = "\n".join(f"line number {i} of a longer text" for i in range(40))
    texts = {1: BSD, 2: MIT, 3: GPL, 4: f"{filler}\n{BSD}\n{filler}\n{MIT}", 5: BSD.split("\n")[0], 6: filler}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()}
    assert found == {1: "bsd", 2: "mit", 3: "gpl", 4: "bsd,mit", 5: "", 6: ""}


def test_words_of_a_notice_in_other_places_are_none(spark):
    """Made-up sentences with all words of a notice, but not one after the other."""
    texts = {1: "The study was released by MIT researchers under a grant; the authors hold no license.",
             2: "Released under the Apache License by a team at MIT.", 3: "Released under the MIT license."}
    found = licenses.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.labels, r.score) for r in found} == {1: ("", 0.0), 2: ("apache", 1.0), 3: ("mit", 1.0)}
