"""Test that unseen languages are filtered out even if they share a script with training languages."""

import pytest

from corpus_pipeline import keep_known_languages
from tests.llm.corpus import read_parquet_rows
from tests.support import create_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"

# Synthetic test data: two Italian texts and one Finnish text.
UNSEEN_LANGUAGE_TEXTS = [
    "Il gatto dorme sul divano mentre fuori piove e i bambini giocano nella stanza accanto.",
    "La mattina presto il mercato della piazza si riempie di gente che compra frutta, verdura e"
    " pane fresco. I bambini corrono verso la scuola mentre gli anziani leggono il giornale seduti"
    " davanti al bar. Nel pomeriggio le strade diventano silenziose.",
    "Eilen menin ystävieni kanssa rannalle, ja sitten söimme yhdessä illallisen ennen sadetta.",
]


@pytest.mark.parametrize("tables", ["sample_tables", "corpus_tables"])
def test_drops_unseen_latin_script_languages_and_keeps_short_valid_texts(
    spark, request, tables
):
    rows = read_parquet_rows(request.getfixturevalue(tables))
    labelled_rows = [(row["doc_id"], row["text"], row["lang"]) for row in rows]
    long_texts = [text for _, text, _ in labelled_rows if len(text) > 1000]
    short_texts = [
        " ".join(max(text.split("\n"), key=len).split()[:6]) for text in long_texts[:20]
    ]
    valid_texts = [
        *short_texts,
        f"{short_texts[0]} " * 500,
        long_texts[0] + " buy now" * 2000,
    ]
    unlabelled_rows = [
        (None, text, None) for text in UNSEEN_LANGUAGE_TEXTS + valid_texts
    ]
    docs_df = create_dataframe(spark, DOCUMENT_SCHEMA, labelled_rows + unlabelled_rows)
    retained_texts = {
        row.text for row in keep_known_languages(spark, docs_df, "").collect()
    }
    assert not retained_texts & set(UNSEEN_LANGUAGE_TEXTS)
    assert retained_texts >= {*long_texts, *valid_texts}
