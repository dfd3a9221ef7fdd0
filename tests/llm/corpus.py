"""Test helpers for generating synthetic text and reading sample tables as Python values."""

import random
import string

import duckdb
import pyarrow.parquet as pq

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"


def generate_words(count: int, seed: int, vocabulary: int = 3000) -> list[str]:
    vocab_rng = random.Random(0)
    sample_rng = random.Random(seed)
    vocab_words = [
        "".join(
            vocab_rng.choices(string.ascii_lowercase + "éñ", k=vocab_rng.randint(2, 8))
        )
        for _ in range(vocabulary)
    ]
    return sample_rng.choices(vocab_words, k=count)


def generate_prose(count: int, seed: int) -> str:
    words = generate_words(count, seed, vocabulary=400)
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def query_duckdb_rows(data_dir: str, table_name: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register(
            table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
        )
        return connection.sql(query).fetchall()
