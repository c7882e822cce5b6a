"""Test that operators preserve input columns whose names collide with internal columns."""

import pytest
from pyspark.sql import functions as F

from starloom.llm.boilerplate import drop_boilerplate_lines
from starloom.llm.decontamination import find_benchmark_matches
from starloom.llm.fingerprints import add_fingerprint
from starloom.llm.jaccard import drop_near_duplicates
from starloom.llm.language import identify_language, learn_prototypes
from starloom.llm.main_text import extract_main_text, fit_content_model
from starloom.llm.packing import pack_pieces
from starloom.llm.sharding import assign_shards, record_size
from starloom.llm.tokens import count_tokens, vocabulary_path
from tests.llm.corpus import make_documents

EXTRA_COLUMNS = (
    "_salt a.b bin block count document first_slot group_key hashes kept node part piece_row"
    " position RECORD row_id shift site size text_hash weight"
).split()
OPERATORS = {
    "boilerplate": lambda docs: drop_boilerplate_lines(docs, F.lit("host")),
    "near duplicates": drop_near_duplicates,
    "matches": lambda docs: find_benchmark_matches(
        docs, docs.withColumn("item_id", F.lit(1))
    ),
    "packing": lambda docs: pack_pieces(
        docs.withColumns({"piece": F.lit(0), "length": F.lit(9)})
    ),
    "sharding": lambda docs: assign_shards(docs, "text", record_size("text"), shards=2),
    "fingerprints": add_fingerprint,
    "main text": lambda docs: extract_main_text(
        docs.withColumnRenamed("text", "html"), fit_content_model()
    ),
    "language": lambda docs: identify_language(
        docs, learn_prototypes(docs.withColumn("lang", F.lit("en")))
    ),
    "tokens": lambda docs: count_tokens(docs, vocabulary_path()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_extra_columns(spark, name):
    docs = make_documents(spark, ["one text", "another", None])
    docs = docs.select("*", *[F.lit(column).alias(column) for column in EXTRA_COLUMNS])
    rows = OPERATORS[name](docs).collect()
    assert [[row[column] for column in EXTRA_COLUMNS] for row in rows] == [
        EXTRA_COLUMNS
    ] * 3
