"""Lines that documents of a host share, on made-up documents."""

from __future__ import annotations

from gearlake.llm import quality


def letters(i: int) -> str:
    return "".join(chr(97 + int(c)) for c in f"{i:05d}")


def test_footer_longer_than_all_other_lines(spark):
    """40 documents of short lines share a long footer and a short line; 40 copies of another share their lines."""
    footer, short = " ".join(f"legal{letters(j)}" for j in range(60)), "back to top"
    own = lambda i: "\n".join(f"{letters(i * 10 + j)} {letters(i)} line" for j in range(10))
    texts = [f"{own(i)}\n{short}\n{footer}" for i in range(40)] + [own(99)] * 40 + [footer]
    docs = spark.createDataFrame([("h", t) for t in texts], "host string, text string")
    found = {r["hash"] for r in quality.common_lines(docs, 20, 0.1).collect()}
    keys = docs.sparkSession.createDataFrame([(footer,), (short,)], "text string").select(
        quality.line_keys(quality.F.col("text"))[0]["hash"].alias("hash"))
    assert found == {r["hash"] for r in keys.collect()}
