import random

from cataloom.llm.queries import URL_RULES
from cataloom.llm.url_filter import classify_urls
from tests.support.frames import assert_rows, settings

RULES_SCHEMA = "host string, path string, verdict string"


def test_url_parsing_and_rule_precedence(frame):
    cases = [
        (
            "HTTPS://WWW.Example.COM/en/a?q=/x#y",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?u=http://x.net/es/", "example.com", "", None, "allow"),
        ("http://É.net/es/\n", "É.net", "/es/\n", "net/es/", "block"),
        ("http://x.net:80/es/", "x.net:80", "/es/", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (
            f"a://{'x.' * 5000}net/fr/{'y/' * 5000}",
            f"{'x.' * 5000}net",
            f"/fr/{'y/' * 5000}",
            "net/fr/",
            "block",
        ),
    ]
    schema = "url string, verdict string, _spare string, prefix int"
    pages_df = frame([(case[0], "old", "kept", 1) for case in cases], schema)
    classified_df = classify_urls(pages_df, frame(URL_RULES, RULES_SCHEMA))
    assert_rows(
        classified_df.select("url", "host", "path", "rule", "verdict", "_spare"),
        [(*case, "kept") for case in cases],
    )


def test_matches_brute_force_with_hash_prefix_collisions(spark, frame):
    rng = random.Random(1)

    def make_host_and_path(max_parts):
        host = ".".join(rng.choices("abc", k=rng.randint(1, max_parts)))
        return (
            host,
            ("/" + "".join(rng.choices("xy/", k=4)))[: rng.randint(0, max_parts + 1)],
        )

    rules = [
        (*make_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    urls = [make_host_and_path(4) for _ in range(300)]
    expected = []
    for host, path in urls:
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule[0]}")]
        matches = [
            (len(h + p), len(h), v, h + p)
            for h, p, v in host_rules
            if path.startswith(p)
        ]
        *_, verdict, rule = max(matches, default=("block", None))
        expected.append((f"s://{host}{path}", host, path, rule, verdict))
    ignored_rules = [
        (None, "/", "allow"),
        ("a", "/", None),
        ("a", "/x", "maybe"),
        ("a.b.c.", "a/", "allow"),
    ]
    pages_df = frame([row[:1] for row in expected], "url string")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows(
            classify_urls(
                pages_df,
                frame(rules + ignored_rules, RULES_SCHEMA),
                default="block",
                prefix_bytes=1,
            ),
            expected,
        )


def test_empty_tables(frame):
    assert_rows(
        classify_urls(frame([("a://b/",)], "url string"), frame([], RULES_SCHEMA)),
        [("a://b/", "b", "/", None, "allow")],
    )
    assert_rows(
        classify_urls(
            frame([], "url string"), frame([("b", None, "block")], RULES_SCHEMA)
        ),
        [],
    )
