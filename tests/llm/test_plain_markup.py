"""Pages without telling elements or classes: menus and footers are known by their recurring shape. All pages are made up."""

from __future__ import annotations

from gearlake.llm import site_text

WORDS = "river stone window garden letter winter market bridge candle summer forest silver".split()


def sentence(n: int, length: int) -> str:
    return " ".join(WORDS[(n * 7 + i * (n % 5 + 1)) % 12] + str(n % 89) for i in range(length))


def test_changing_menus_and_footers_go(spark):
    rows, wanted = [], {}
    for i in range(40):
        menu = "".join(f"<li><a href='/{k}'>{sentence(i + k, 1)}</a></li>" for k in range(3 + i % 3))
        story = [sentence(i, 4), *[sentence(100 * i + k, 30) for k in range(1 + i % 4)], f"Short {i}."]
        rows.append((i, f"http://plain.org/{i}", f"<body><div><ul>{menu}</ul></div><div><h1>{story[0]}</h1>"
                     + "".join(f"<p>{p}</p>" for p in story[1:]) + f"</div><div>Footer {sentence(i + 50, 3)}</div></body>"))
        wanted[i] = "\n".join(story)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in site_text.main_text(pages).collect()} == wanted


def test_deeply_nested_page(spark):
    depth = 50_000
    html = "<div>a" * depth + "</section></div>" * depth
    pages = spark.createDataFrame([(1, None, html)], "page_id long, url string, html string")
    assert site_text.main_text(pages).first().text == "\n".join("a" * depth)


def test_no_pages(spark):
    assert site_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
