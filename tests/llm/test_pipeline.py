"""End-to-end pipeline tests using documents that exercise every stage."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from scorebook.llm.files import vocabulary_path
from scorebook.llm.queries import BYTE_VOCABULARY
from tests.compare import rows
from tests.llm.brute_force import tiktoken_encoding
from tests.llm.corpus import DOCUMENTS_SCHEMA, replace_random_words, generate_words

BENCHMARK_TEXT = " ".join(generate_words(1000, 30))


def run(spark, data_dir, corpus):
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in corpus], DOCUMENTS_SCHEMA
    )
    for name in ("n_chars", "score", "set", "token_ids"):
        table = table.append_column(name, pa.nulls(len(table), pa.int64()))
    pq.write_table(table, data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]}),
        data_dir / "benchmark.parquet",
    )
    return corpus_pipeline.run(spark, str(data_dir)).toArrow()


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    clean_texts = {key: " ".join(generate_words(key, 150)) for key in range(40)}
    clean_texts[40] = " ".join(generate_words(40, 50_000))
    # The email address is synthetic.
    dirty_texts = {
        50: None,
        51: "",
        52: "123 456",
        53: clean_texts[1],
        54: " ".join(replace_random_words(clean_texts[2].split(), 2, 0)),
        55: " ".join(
            [*generate_words(55, 100), BENCHMARK_TEXT, *generate_words(56, 100)]
        ),
        56: " ".join([*generate_words(57, 100), "someone@mail.example.com"]),
    }
    corpus = [
        (key, text, "xx" if key % 5 else None)
        for key, text in (clean_texts | dirty_texts).items()
    ]
    result = run(spark, tmp_path, [*corpus, corpus[3]])

    expected = [
        *clean_texts.items(),
        (56, " ".join([*generate_words(57, 100), "[EMAIL]"])),
    ]
    encode = tiktoken_encoding(vocabulary_path(BYTE_VOCABULARY)).encode_ordinary
    assert rows(result, "doc_id", "token_ids") == sorted(
        (k, encode(text)) for k, text in expected
    )
    assert set(rows(result, "round_trips")) == {(True,)}


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert run(spark, tmp_path, []).num_rows == 0
