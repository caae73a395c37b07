from urllib.parse import urlparse

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from shopflow.operators import catalog
from tests.helpers import events, rows


def python_name(url):
    """The naming rule written with the standard library, for comparison."""
    seg = urlparse(url).path.split("/")[-1]
    seg = seg.replace(".html", "").replace(".htm", "").replace("-", " ").strip()
    return seg.title() if len(seg) > 3 else None


CASES = ["https://shop.example/gold-ring-1.0crt.html?a=1", "https://shop.example/abc.html",
         "https://shop.example/ring/", "https://shop.example/cart/id/12345", "https://shop.example/x;p=1/y-z-ring;q",
         "https://www.shop.de/ring-é-àx#frag", "/relative/path-name", "https://shop.example/a.htm.html-b"]


def test_names_from_urls(spark):
    df = spark.createDataFrame([(u,) for u in CASES], "url string")
    got = {r.url: r.n for r in df.select("url", catalog.name_from_url(F.col("url")).alias("n")).collect()}
    assert got["https://shop.example/gold-ring-1.0crt.html?a=1"] == "Gold Ring 1.0Crt"
    assert got["https://shop.example/abc.html"] is None
    assert got["https://shop.example/ring/"] is None
    assert got["https://shop.example/cart/id/12345"] == "12345"
    for u in CASES:
        assert got[u] == python_name(u), u


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ-.0123/ ", min_size=0, max_size=25), min_size=1, max_size=10))
def test_names_match_standard_library(spark, paths):
    urls = ["https://shop.example/" + p for p in paths]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    for r in df.select("url", catalog.name_from_url(F.col("url")).alias("n")).collect():
        assert r.n == python_name(r.url)


def test_html_names():
    assert catalog.name_from_html("<h1> Gold <b>Ring</b></h1>") == "GoldRing"
    assert catalog.name_from_html("<title>Gold Ring | Shop</title>") == "Gold Ring"
    assert catalog.name_from_html("<title>x</title><h1></h1>") == ""
    assert catalog.name_from_html("<script>var a='<h1>no</h1>'</script><title>T &amp; U|v</title>") == "T & U"
    assert catalog.name_from_html("<h1>A&nbsp;</h1><h1>B</h1>") == "A"
    assert catalog.name_from_html("<p>nothing</p>") is None


def test_html_names_on_spark(spark):
    pages = spark.createDataFrame(
        [("1", "u", 200, "<h1>Ring</h1>"), ("2", "u", 404, "<h1>Ring</h1>"), ("3", "u", None, None),
         ("4", "u", 200, None)],
        "product_id string, url string, http_status bigint, html string").withColumn(
        "fetched_at", F.current_timestamp())
    got = rows(catalog.product_names_from_html(pages), "product_id", "product_name")
    assert got == [("1", "Ring"), ("2", None), ("3", None), ("4", None)]


def test_first_sighting_by_priority_then_time(spark):
    ev = events(spark, [
        {"_id": "a", "collection": "add_to_cart_action", "time_stamp": 1, "product_id": "7", "current_url": "cart", "ip": "1"},
        {"_id": "b", "collection": "view_product_detail", "time_stamp": 9, "product_id": "7", "current_url": "view", "ip": "2"},
        {"_id": "c", "collection": "view_product_detail", "time_stamp": 9, "product_id": "", "viewing_product_id": "8",
         "current_url": "v8", "ip": "3"},
        {"_id": "d", "collection": "product_view_all_recommend_clicked", "time_stamp": 1, "product_id": "9",
         "viewing_product_id": "10", "referrer_url": "ref", "current_url": "cur", "ip": "4"},
        {"_id": "e", "collection": "view_listing_page", "time_stamp": 1, "product_id": "11", "current_url": "x"},
        {"_id": "f", "collection": "view_product_detail", "time_stamp": 1, "product_id": "12", "current_url": ""},
    ])
    cat = catalog.build_product_catalog(catalog.product_candidates(ev))
    assert rows(cat) == [("10", "4", "ref"), ("7", "2", "view"), ("8", "3", "v8")]


def test_pending_and_coverage(spark):
    cat = spark.createDataFrame([("1", "i", "u/a-ring"), ("2", "i", "u/x"), ("3", "i", "u/")],
                                "product_id string, ip string, url string")
    done = spark.createDataFrame([("2",)], "product_id string")
    assert rows(catalog.pending_products(cat, done), "product_id") == [("1",), ("3",)]
    cov = catalog.name_coverage(catalog.name_products_from_urls(cat)).first()
    assert (cov.total, cov.named, cov.unnamed, cov.named_pct, cov.unnamed_pct) == (3, 1, 2, 33.3, 66.7)


def test_text_nodes_as_a_browser_reads_them():
    read = catalog.name_from_html
    assert read("<h1>Ring < 5 mm</h1>") == "Ring < 5 mm"
    assert read("<h1> Gold <b> ring </b>&amp; case</h1>") == "Goldring& case"
    assert read("<title>A <b>bold</b> ring | Shop</title>") == "A <b>bold</b> ring"
    assert read("<textarea><h1>no</h1></textarea><h1>yes</h1>") == "yes"
