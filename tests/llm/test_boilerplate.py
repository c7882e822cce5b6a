from starloom.llm import queries
from starloom.llm.boilerplate import drop_boilerplate_lines, url_host
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_equals_sql
from tests.support import to_multiset, get_executed_plan, create_dataframe

PAGE_SCHEMA = "source string, text string"


def test_query_matches_sql_without_python_udfs_or_hash_shuffle(spark, corpus_tables):
    result = queries.line_dedup(spark, corpus_tables)
    assert_equals_sql(result, queries.LINES_WITHOUT_BOILERPLATE_SQL, corpus_tables)
    plan = get_executed_plan(result)
    assert "Python" not in plan and "Exchange hashpartitioning" not in plan


def test_detects_boilerplate_per_host(spark, either_size):
    above_threshold = [(None, f"menu\nstory {n}\n\n menu \r") for n in range(3)]
    at_threshold = [("big", "menu\nmenu\nnews")] * 3 + [("big", None)] * 3
    below_min_pages = [("tiny", "menu")] * 2
    pages = create_dataframe(
        spark, PAGE_SCHEMA, above_threshold + at_threshold + below_min_pages
    )
    assert to_multiset(drop_boilerplate_lines(pages, max_ratio=0.5)) == to_multiset(
        [(None, f"story {n}\n", 4, 2) for n in range(3)]
        + [("big", "menu\nmenu\nnews", 3, 0), ("big", None, 0, 0)] * 3
        + [("tiny", "menu", 1, 0)] * 2
    )


def test_unique_edge_case_texts_are_unchanged(spark):
    pages = create_dataframe(
        spark, PAGE_SCHEMA, [("site", text) for text in EDGE_CASE_TEXTS]
    )
    assert to_multiset(
        drop_boilerplate_lines(pages).select(pages.columns)
    ) == to_multiset(pages)
    assert drop_boilerplate_lines(pages.limit(0)).count() == 0


def test_removes_all_shared_lines_from_very_long_pages(spark):
    shared = "\n".join(f"line {n}" for n in range(50_000))
    pages = create_dataframe(
        spark, PAGE_SCHEMA, [("site", f"{shared}\nown {n}") for n in range(3)]
    )
    assert to_multiset(drop_boilerplate_lines(pages)) == to_multiset(
        ("site", f"own {n}", 50_001, 50_000) for n in range(3)
    )


def test_groups_by_url_host_and_preserves_other_columns(spark):
    schema = "url string, text string, site int, hashes int, kept int, record int, n_lines string"
    urls = ["http://A.test/1", "https://a.test:8/2?q", "http://a.test", "not a url"]
    pages = create_dataframe(
        spark, schema, [(url, "menu", 1, 2, 3, 4, "old") for url in urls]
    )
    assert to_multiset(
        drop_boilerplate_lines(pages, url_host("url")).drop("url")
    ) == to_multiset([(1, 2, 3, 4, "", 1, 1)] * 3 + [(1, 2, 3, 4, "menu", 1, 0)])
