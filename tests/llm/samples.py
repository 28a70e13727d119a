"""Small corpora for the tests. All texts are made up."""

import random

from pyspark.sql import DataFrame

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the of and river stone lamp quiet gate über état ночь 水 it's north-east walks, opens. Tall tall 42 7".split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(WORDS) + pick.choice((" ", " ", " ", " ", "\n", "  ", "\t")) for _ in range(words))


def odd_texts() -> list[str | None]:
    return [None, "", " ", "\n\n", "a", "one two", "one two three", prose(1, 80), prose(1, 80), prose(2, 400), prose(3, 30_000), "same line here\n" * 40,
            "z" * 5000, "ab" * 3000, "no\xa0break  space　x", "tail \n", "\x1c control \x00 x", "ÀÉ Ü ß İ ı", "<|endoftext|> written out"]


def corpus(spark, texts=None) -> DataFrame:
    """Rows with the given texts, ids from 0, and null values in every other column now and then."""
    texts = odd_texts() if texts is None else texts
    rows = [(i, t, None if i % 3 else "en", None if i % 4 else "src", None if i % 5 else len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def texts_of(docs: DataFrame) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}


def by_id(df: DataFrame) -> dict:
    rows = df.collect()
    found = {r["doc_id"]: r.asDict() for r in rows}
    assert len(found) == len(rows)
    return found
