"""Test that each duplicate group keeps one intact document, regardless of its share of the host."""

import random

from corpus_pipeline import remove_boilerplate, remove_near_duplicates
from tests.llm.corpus import random_words
from tests.support import to_multiset, create_dataframe

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
FOOTER = "the footer of every page"


def prose(rng, *words_per_line):
    return "\n".join(" ".join(random_words(rng, count)) for count in words_per_line)


def replace_random_word(rng, text):
    lines = [line.split() for line in text.split("\n")]
    (words,) = rng.choices(lines, map(len, lines))
    words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return "\n".join(map(" ".join, lines))


def test_keeps_one_intact_document_per_duplicate_group(spark):
    rng = random.Random(0)
    duplicate_groups = [
        (["few exact"], 4, [50] * 8, False),
        (["many exact"], 120, [400], False),
        (["few near"], 2, [50] * 8, True),
        (["many near"], 200, [50] * 8, True),
        (["one long line"], 200, [280, 60, 60], True),
        (["short lines"], 50, [4] * 100, True),
        (["mirror a", "mirror b", "mirror c"], 30, [50] * 8, True),
    ]
    unique_docs, duplicates = [], []
    for hosts, count, words_per_line, is_near_duplicate in duplicate_groups:
        original = prose(rng, *words_per_line)
        unique_docs += [
            (hosts[0], original),
            *[(host, prose(rng, 60)) for host in hosts * 10],
        ]
        for n in range(count):
            text = replace_random_word(rng, original) if is_near_duplicate else original
            duplicates.append((hosts[n % len(hosts)], text))
    rows = [
        (n, host, f"{text}\n{FOOTER}")
        for n, (host, text) in enumerate(unique_docs + duplicates)
    ]
    cleaned_df = remove_boilerplate(
        spark, create_dataframe(spark, DOCUMENT_SCHEMA, rows), ""
    )
    assert to_multiset(cleaned_df.drop("doc_id")) == to_multiset(
        unique_docs + duplicates
    )
    assert to_multiset(
        remove_near_duplicates(spark, cleaned_df, "").drop("doc_id")
    ) == to_multiset(unique_docs)


def test_removes_boilerplate_from_pages_with_little_other_content(spark, either_size):
    rng = random.Random(0)
    template = prose(rng, 30, 30)
    duplicate_body = prose(rng, 40, 40)
    bodies = [prose(rng, word_count) for word_count in [100] * 3 + [3] * 20] + [
        duplicate_body
    ] * 5
    texts = [*(f"{template}\n{body}" for body in bodies), template]
    docs_df = create_dataframe(
        spark, DOCUMENT_SCHEMA, [(n, None, text) for n, text in enumerate(texts)]
    )
    assert to_multiset(
        remove_boilerplate(spark, docs_df, "").drop("source")
    ) == to_multiset(enumerate(bodies))
