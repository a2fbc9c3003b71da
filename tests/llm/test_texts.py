"""Toxicity, page texts and URL verdicts on small rows made up for the tests."""

from meteolake.llm import html_extract, toxicity, url_filter


def test_toxic_sentence_is_found(spark):
    # Made-up texts: a document is labelled toxic if one sentence holds an insult.
    calm = ["The river runs north", "We baked bread today", "A train left the station", "Rain fell on the hills"]
    rows = [(k, ". ".join([calm[k % 4], *(["you stupid fool"] if k % 5 == 0 else []), calm[(k + 1) % 4]]), int(k % 5 == 0)) for k in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.where("doc_id < 150").select("doc_id", "toxic"))
    found = {r["doc_id"]: r for r in toxicity.score(docs, model).collect()}
    assert all((found[k]["score"] >= 0.5) == bool(label) for k, _, label in rows)
    assert found[900]["score"] == found[901]["score"] == 0 and len(found) == 202
    spot = found[0]["sentences"][0]
    assert "stupid" in rows[0][1][spot["begin"] : spot["end"]]
    assert toxicity.drop_toxic(docs, model).count() == 162


def test_page_text_without_the_frame(spark):
    def page(k):
        return (
            f"<html><head><title>T{k}</title></head><body><header>Site</header><nav><a href='/'>Home {k}</a></nav><div class='cookie-notice'>We use cookies</div>"
            f"<article><h1>Title {k}</h1><p>First &amp; <b>bold</b>\n text {k}<p>Second<script>x('</p>')</script> part</p><form>Name</form><p class=hint>Same on all pages</p></article>"
            f"<aside>Other {k}</aside><section id=comments><p>Reader {k}</p></section><footer>&copy;</footer></body></html>"
        )

    rows = [(k, f"http://a.test/{k}", page(k)) for k in range(6)] + [(6, None, None), (7, "http://b.test/", "just <i>text</i>")]
    found = {r["page_id"]: r for r in html_extract.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[2]["text"] == "Title 2\nFirst & bold text 2\nSecond part" and found[2]["n_chars"] == len(found[2]["text"])
    assert found[6]["text"] == "" and found[7]["text"] == "just text" and len(found) == 8


def test_rare_kinds_of_page_count_for_the_wrapper(spark):
    # Made-up pages of 101 kinds: only the rarest shows that the heading is no part of the template.
    names = [a + b for a in "bcdfghjklmn" for b in "bcdfghjklmn"][:101]
    rows = [(2 * k + copy, "http://a.test/", f"<article><h1>{'Other' if k == 100 else 'Same'}</h1><p>Text {k} {copy}</p><div class=z{name}>x</div></article>") for k, name in enumerate(names) for copy in range(1 if k == 100 else 2)]
    found = {r["page_id"]: r["text"] for r in html_extract.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0].startswith("Same\nText 0 0") and found[200].startswith("Other\nText 100 0") and len(found) == 201


def test_article_deep_down_or_far_behind_is_found():
    far = "".join(f"<div class={a}{b}>x</div>" for a in "bcdfghjklmnpqrstvwxyz" for b in "bcdfghjklmnpqrstvwxyz")
    for before in ("<div>" * 60, far):
        source = f"{before}<article class=post><h1>Title</h1><article>First</article><p>Second</p></article>"
        page = html_extract.Page(source)
        slots = {name for slot, block in page.blocks if block != "x" for name in [page.slots[slot][1]]}
        assert slots == {"article"} and [b for _, b in page.blocks if b != "x"] == ["Title", "First", "Second"]


def test_url_rules_and_model(spark):
    rules = [url_filter.Rule("com", "/", "allow"), url_filter.Rule("shop.com", "/en/", "block")]
    urls = ["https://WWW.Shop.com/en/1?x", "http://myshop.com/en/", "http://best-casino.org/en/5", "http://town-library.org/en/5", None, "no address", "http://a.com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge(pages, rules, url_filter.train(url_filter.labelled_urls(spark))).collect()}
    assert found[0] == ("www.shop.com", "/en/1", "shop.com/en/", "block") and found[1][2:] == ("com/", "allow")
    assert found[2][2:] == (None, "block") and found[3][2:] == (None, "allow")
    assert found[4][:3] == found[5][:3] == ("", "", None) and found[6][:3] == ("a.com", "", None)


def test_long_harmless_text_is_not_toxic(spark):
    rows = [(k, f"A calm line number {k}. {'You stupid fool' if k % 3 == 0 else 'You kind friend'}. The end", int(k % 3 == 0)) for k in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scorer = toxicity.SentenceScorer(toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic")))
    assert scorer.score("You kind friend. " * 20_000)[0] < 0.5 < scorer.score("You kind friend. " * 20_000 + "You stupid fool")[0]
    assert toxicity.score(docs.limit(0), scorer.model).count() == 0
