import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import assert_rows_equal, get_physical_plan
from tidestar.llm import url_filter
from tidestar.llm.jobs import URL_RULES
from tidestar.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlTrie,
    apply_url_rules,
    read_url_rules,
)

hosts = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
paths = st.just("") | st.text("/ab", max_size=4).map("/".__add__)
rule_lists = st.lists(st.builds(UrlRule, st.sampled_from([ALLOW, BLOCK]), hosts, paths))


@given(rule_lists, hosts, paths)
def test_trie_longest_match_agrees_with_brute_force(rules, host, path):
    matches = [
        (len(rule.host), len(rule.path), rule.host + rule.path, rule.verdict)
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    assert UrlTrie.of(rules).longest_match(host, path) == (
        max(matches)[2:] if matches else None
    )


def test_classifies_edge_case_and_duplicate_urls_without_shuffle(frame):
    long_path = "/de/" + "x/" * 50_000
    expected = [
        (
            "HTTP://M.Example.ORG/en/12?q=/",
            "m.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", ALLOW),
        ("http://example.org/es", "example.org", "/es", "org/", ALLOW),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("http://example.org#/es/", "example.org", "", None, BLOCK),
        ("x://É.com/fr/\n?to=http://b.com/de/", "É.com", "/fr/\n", "com/fr/", ALLOW),
        (f"http://a.com{long_path}", "a.com", long_path, "com/de/", BLOCK),
        ("example.org/es/", "", "", None, BLOCK),
        ("", "", "", None, BLOCK),
        (None, "", "", None, BLOCK),
        (None, "", "", None, BLOCK),
    ]
    pages = frame("url string", *(row[:1] for row in expected))
    result_df = apply_url_rules(pages, URL_RULES, default=BLOCK)
    assert "Exchange" not in get_physical_plan(result_df)
    assert_rows_equal(result_df, expected)


def test_bare_host_strips_userinfo_port_and_trailing_dot(frame):
    # The usernames and password are dummy test values.
    host_variants = [
        "example.org:8080",
        "Example.org.",
        "example.org.:",
        "a@b:pw@example.org:443",
    ]
    urls = [
        (f"https://{host}/es/1",) for host in (*host_variants, "example.org@[::1]:80")
    ]
    pages = frame("url string", *urls)
    result_df = apply_url_rules(pages, URL_RULES, bare_host=True).select(
        "host", "verdict"
    )
    assert_rows_equal(result_df, [*[("example.org", BLOCK)] * 4, ("[::1]", ALLOW)])
    assert_rows_equal(
        apply_url_rules(pages, URL_RULES).select("verdict"), [(ALLOW,)] * 5
    )


def test_output_overwrites_conflicting_columns_and_preserves_others(frame):
    pages = frame("url string, Host int, rule int, _match int", ("a://org/", 1, 2, 3))
    assert_rows_equal(
        apply_url_rules(pages, URL_RULES), [("a://org/", "org", "org/", 3, "/", ALLOW)]
    )
    assert_rows_equal(apply_url_rules(pages.limit(0), []), [])


def test_rejects_invalid_or_too_many_rules(frame, monkeypatch):
    with pytest.raises(ValueError, match="not a valid rule"):
        apply_url_rules(frame("url string"), [UrlRule("deny", "org")])
    monkeypatch.setattr(url_filter, "MOST_RULES", 4)
    with pytest.raises(ValueError, match="cannot be broadcast"):
        apply_url_rules(frame("url string"), URL_RULES)


def test_reads_rules_from_blocklist_directory(spark, frame, tmp_path):
    (tmp_path / "hosts.txt").write_text(
        "# spam\n\n *.a.example \r\n.a.example\nb.example # ads\n"
    )
    (tmp_path / "paths.txt").write_text("https://c.example/shop/\n")
    rules = read_url_rules(spark, str(tmp_path), BLOCK)
    expected = [("a.example", ""), ("b.example", ""), ("c.example", "/shop/")]
    assert rules == [UrlRule(BLOCK, *entry) for entry in expected]

    pages = frame("url string", ("http://www.a.example",), ("http://c.example/news/",))
    assert_rows_equal(
        apply_url_rules(pages, rules).select("rule"), [("a.example",), (None,)]
    )


@pytest.mark.parametrize(
    "entry", ["0.0.0.0 a.example", "a.example/?page=1", "/shop/", "a.*.org"]
)
def test_rejects_blocklist_entry_that_can_never_match(spark, tmp_path, entry):
    (tmp_path / "list.txt").write_text(entry)
    with pytest.raises(ValueError, match="not a valid rule"):
        read_url_rules(spark, str(tmp_path), BLOCK)
