"""Main text of small pages written for these tests."""

import pytest
from pyspark.sql import functions as F

from linkloom.llm.main_text import main_text, main_text_column

PROSE = "It was the best of the days that they had seen, and all of it was on the house for the people who came."


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""), ("", ""), ("   ", ""), ("plain", "plain"), ("<p>a<script>b</p>", "a"),
        ("<nav><a href=/>Home</a></nav><article><h1>T</h1><p>One.</p><p>Two.</p></article><footer>f</footer>", "T\nOne.\nTwo."),
        (f"<div class='top-menu'>Menu</div><div><h2>Title</h2><p>{PROSE}</p><p>Yes.</p></div><div id='cookie-notice'>{PROSE}</div>", f"Title\n{PROSE}\nYes."),
        (f"<article><p>{PROSE}</p><div class=ad>{PROSE}</div><section class=comments><p>{PROSE}</p></section></article>", PROSE),
        (f"<main><p>{PROSE}</p><ul><li><a>Related one</a><li><a>Related two</a></ul></main>", PROSE),
        ("<article>a&nbsp;&amp;\n &#233;<br>b<!-- c --><b>c</b>d</article>", "a & é bcd"),
        ("<article><header><h1>Head</h1></header><p>x</article><aside>y</aside><header>z</header>", "Head\nx"),
        ("<article><p>a<form><input><label>Name</label></form><p hidden>b<p>c</article>", "a\nc"),
        ("</div></p><p>x</b></article>y", "x\ny"),
        # End tags that may be left out, and links that are never ended.
        (f"<html><head><meta charset=utf-8><title>T</title><body><p>{PROSE}", PROSE),
        (f"<head><title>T</title><script>x</script><p>{PROSE}", PROSE),
        (f"<head><title>T</title>{PROSE}", PROSE),
        (f"<body><a name=top><article><h1>Head</h1><p>{PROSE}</article>", f"Head\n{PROSE}"),
        (f"<article><p><a href=1>x<a href=2>y</a> {PROSE}<p>{PROSE}</article>", f"xy {PROSE}\n{PROSE}"),
        (f"<article><a href=1>Up<p>{PROSE}<p>{PROSE}</article>", f"{PROSE}\n{PROSE}"),
        (f"<article><p>{PROSE}</p><a href=1><div><p>{PROSE}</p></div></a></article>", PROSE),
        (f"<p hidden><b>x<div>{PROSE}</div><table><tr><td hidden>y<tr><td>{PROSE}</table>", f"{PROSE}\n{PROSE}"),
        # Names that only sound like page furniture.
        (f"<article><h2 id=social-impact>Social impact</h2><p>{PROSE}<h2 id=search-results class=share>Results</h2><p>{PROSE}</article>", f"Social impact\n{PROSE}\nResults\n{PROSE}"),
        (f"<div class='content right-sidebar'><article><p>{PROSE}</article></div>", PROSE),
        (f"<main><div class='post no-comments'><h1>Head</h1><p>{PROSE}</div></main>", f"Head\n{PROSE}"),
        (f"<div class='post no-comments'><h1>Head</h1><p>{PROSE}</div><div class=sidebar><p>{PROSE}</div>", f"Head\n{PROSE}"),
        (f"<main><p>{PROSE}<p>{PROSE}<section id=related-work><h2>Related work</h2><p>{PROSE}</section></main>", f"{PROSE}\n{PROSE}\nRelated work\n{PROSE}"),
        (f"<main><article><p>{PROSE}</article><div id=comments><h2>Comments</h2><p>{PROSE}<p>{PROSE}</div></main>", PROSE),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


def test_column_keeps_every_row(spark):
    long_page = "<article>" + "<p>one of the words</p>" * 20_000 + "</article>"
    pages = spark.createDataFrame([(1, None), (2, "<p>x"), (2, "<p>x"), (None, long_page)], "page_id int, html string")
    got = pages.select("page_id", main_text_column(F.col("html")).alias("text")).collect()
    assert sorted((r["page_id"] or 0, len(r["text"])) for r in got) == [(0, 20_000 * 17 - 1), (1, 0), (2, 1), (2, 1)]


def test_empty_table(spark):
    assert spark.createDataFrame([], "html string").select(main_text_column(F.col("html"))).count() == 0


@pytest.mark.parametrize(
    "menu, prose",
    [
        (["Главная", "Новости", "Контакты"], "Вчера вечером жители города собрались на площади, чтобы обсудить новый мост через реку. Мэр обещал начать работы весной."),
        (["首页", "新闻", "联系我们"], "昨天晚上，市民们聚集在广场上，讨论新桥的建设计划。市长承诺明年春天开工。"),
        (["ホーム", "ニュース"], "昨日の夜、市民が広場に集まり、新しい橋の計画について話し合いました。市長は来年の春に始めると約束しました。"),
        (["الرئيسية", "الأخبار"], "اجتمع سكان المدينة مساء أمس في الساحة لمناقشة الجسر الجديد فوق النهر. ووعد رئيس البلدية ببدء العمل في الربيع."),
        (["मुखपृष्ठ", "समाचार"], "कल शाम शहर के लोग नदी पर नए पुल के बारे में बात करने के लिए चौक में इकट्ठा हुए। महापौर ने वसंत में काम शुरू करने का वादा किया।"),
        (["Strona główna", "Kontakt"], "Wczoraj wieczorem mieszkańcy miasta zebrali się na rynku, żeby omówić budowę nowego mostu przez rzekę. Burmistrz obiecał start wiosną."),
    ],
)
def test_articles_in_other_languages_stay_and_their_menus_go(menu, prose):
    links = "".join(f"<li><a href=/{i}>{name}</a>" for i, name in enumerate(menu))
    page = f"<body><div><ul>{links}</ul></div><div><p>{prose}</p><p>{prose}</p></div><div><ul>{links}</ul></div>"
    assert main_text(page) == f"{prose}\n{prose}"


def test_deeply_nested_hints_take_linear_time():
    assert main_text(f"<p>{PROSE}<p>{PROSE}" + "<div class=ad>" * 50_000 + "x") == f"{PROSE}\n{PROSE}"
