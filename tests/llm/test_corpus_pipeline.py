"""All stages in a row, on documents partly made up for the test."""

import os

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_drop_what_they_should_and_encode_the_rest(spark, tmp_path):
    source = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").where("text is not null")
    item = "A train leaves Dover at 9 and covers 120 km in 2 hours before a guard asks how fast it went"
    text = source.where("lang = 'en' and n_chars between 600 and 900").orderBy("doc_id").first().text
    other = " ".join(reversed(text.split()))
    added = {10**6: text, 10**6 + 1: text.upper(), 10**6 + 2: text + " some words more.", 10**6 + 3: f"{other} {item}",
             10**6 + 4: "Все люди рождаются свободными и равными в своем достоинстве"}
    rows = spark.createDataFrame([(i, t, None) for i, t in added.items()], "doc_id long, text string, lang string")
    source.unionByName(rows, allowMissingColumns=True).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert len(found.keys() & {10**6, 10**6 + 1, 10**6 + 2}) <= 1 and not found.keys() & {10**6 + 3, 10**6 + 4}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    some = source.where(F.col("doc_id").isin(sorted(found)[:50])).collect()
    assert some and all(found[r.doc_id] == tokenizer.encode(r.text, add_special_tokens=False).ids for r in some)
