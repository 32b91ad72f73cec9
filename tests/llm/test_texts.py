"""Encoding, spans, leaks and languages. Addresses, credentials and questions are made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sproutline.llm import tokenizing
from sproutline.llm.decontamination import find_contamination
from sproutline.llm.languages import identify_languages, learn_languages
from sproutline.llm.personal_data import PATTERNS, matches, sanitise, span_report
from sproutline.llm.secrets import scan_secrets
from sproutline.llm.token_files import read_token_digests, write_token_files
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string"
PARTS = ["a", "the", "é", " ", " ", "  ", "\n", "\n\n", "\t", "\xa0", ".", ",", "!", "23", "'s", "日", "İ", "Σ", "<|endoftext|>", "😀", "\x1c"]


def tokenizer(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def test_codecs_equal_the_library():
    r, words, plain = random.Random(5), tokenizer("word_bpe_49k.json"), tokenizer("byte_bpe_50k.json")
    by_word, by_byte = tokenizing.word_codec(words), tokenizing.byte_codec(plain)
    of_word, of_byte = Tokenizer.from_str(words), Tokenizer.from_str(plain)
    for _ in range(3000):
        text = "".join(r.choice(PARTS) for _ in range(r.randint(0, 14)))
        ids = of_word.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(by_word.encode(text), np.int32).tolist() == ids
        assert by_word.round_trip(text) == (len(ids), " ".join(map(str, ids)), of_word.decode(ids, skip_special_tokens=False))
        assert np.frombuffer(by_byte.encode(text), by_byte.dtype).tolist() == of_byte.encode(text, add_special_tokens=False).ids
    for _ in range(30):  # words long enough for tree concatenation
        text = "".join(r.choice(["the", "ing", "th", "er", "ß", "日"]) for _ in range(r.randint(900, 4000)))
        assert by_word.ids(text) == of_word.encode(text, add_special_tokens=False).ids


def test_signs_and_line_breaks_make_no_new_words():
    """Each word is encoded once, whatever follows it; that is most of the work on long texts."""
    plain = tokenizer("byte_bpe_50k.json")
    codec, library = tokenizing.ByteCodec(plain), Tokenizer.from_str(plain)
    text = "on " + " ".join(f"oak{end} elm{end}" for end in ["", ".", "***", "$$$", "!?", "\nelm", ".\noak", "'s", "(oak)", "<|endoftext|>", "$5", "#é"])
    assert np.frombuffer(codec.encode(text), codec.dtype).tolist() == library.encode(text, add_special_tokens=False).ids
    assert not {" oak***", " elm$$$", "\nelm", "\noak", "(oak)"} & codec.parts.keys()


def test_token_files(spark, tmp_path):
    docs = [(3, "three words here"), (1, None), (2, "many words " * 900), (9, "")]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index = write_token_files(spark.createDataFrame(docs, SCHEMA), path, 2, f"file://{tmp_path}", sequence=64, batch=4)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_digests(index, f"file://{tmp_path}").collect()}
    start = 0
    for doc, text in sorted(docs):
        ids = [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 2]
        assert found[doc] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_personal_data(spark):
    docs = [(i, f"note {w} by Quintrell Ashby mail q.ashby@example.org {w}x") for i, w in enumerate("oak elm fir ash yew".split())]
    docs += [(i, "other words in other notes") for i in range(10, 60)]
    docs += [(90, None), (91, "call +1 (555) 010-9999 or 10.0.0.1 not 10.0.0.999"), (92, "4111 1111 1111 1111"), (93, "a@b" + ".b" * 20000)]
    found = {r.doc_id: r for r in span_report(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert found[91].spans == "ip:26:34,phone:5:22"
    assert (found[92].n_card, found[93].n_email, found[90].spans) == (1, 1, "")
    assert "term:12:21" in found[0].spans  # the name beside the address gives it away
    assert found[10].spans == ""
    row = spark.sql("select 'to a@b.c now' text, array(struct('email' as kind, 3 as start, 8 as end)) spans")
    assert row.select(sanitise(F.col("text"), F.col("spans"))).first()[0] == "to [email] now"


def test_short_names_disclose(spark):
    docs = [(i, f"{w} of the day: Kim Lee, kim.lee@example.org, {w}") for i, w in enumerate("oak elm fir ash yew".split())]
    docs += [(i, f"{i}, one of the many notes of the day") for i in range(10, 60)]
    found = {r.doc_id: r.spans for r in span_report(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert found[0] == "email:25:44,term:16:19,term:20:23,term:25:28,term:29:32"
    assert found[10] == ""


def test_copies_make_no_terms_disclosing(spark):
    docs = [(i, f"note {w} by Quintrell Ashby, q.ashby@example.org, {w}x") for i, w in enumerate("oak elm fir ash yew".split())]
    docs += [(10 + i, f"a note of day {w}") for i, w in enumerate("one two six ten".split())]
    once = {r.doc_id: r.spans for r in span_report(spark.createDataFrame(docs, SCHEMA)).collect()}
    copies = docs + [(100 + i, docs[-1][1]) for i in range(400)]
    found = {r.doc_id: r.spans for r in span_report(spark.createDataFrame(copies, SCHEMA)).collect()}
    assert {i: found[i] for i in once} == once


def test_places_of_very_many_matches(spark):
    text = "é 10.0.0.1 x, " * 5000
    row = spark.createDataFrame([(text,), ("no match",), (None,)], "text string").select(matches(F.col("text"), F.lit(PATTERNS["ip"])).alias("m")).collect()
    assert [(m.start, m.end, m.value) for m in row[0].m] == [(m.start(), m.end(), m[0]) for m in re.finditer(r"[0-9]+(?:\.[0-9]+){3}", text)]
    assert row[1].m == []


def test_secrets(spark):
    token = "Zk3vQ9xT7bLm2Rp8Wd5Y"
    docs = [(1, "Password = 'hunter22' "), (2, f"user=carla {token} at https://db.example.org"), (3, f"{token} alone"), (4, None)]
    found = {r.doc_id: r for r in scan_secrets(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert found[1].spans == "assign:0:20"
    assert found[2].spans == "account:0:10,opaque:11:31,endpoint:35:57"
    assert (found[3].spans, found[4].spans) == ("", "")


def test_long_credential_parts(spark):
    token, account, host = "Zk3vQ9xT7bLm2Rp8Wd5Y" * 14, "carla." * 20 + "x", "db." * 60 + "example.org"
    text = f"user={account} {token} at https://{host}:5432"
    found = scan_secrets(spark.createDataFrame([(1, text)], SCHEMA)).first().spans
    at = [text.index(part) for part in ("user=", token, "https:")]
    assert found == f"account:{at[0]}:{at[1] - 1},opaque:{at[1]}:{at[1] + len(token)},endpoint:{at[2]}:{len(text)}"


def test_contamination(spark):
    item = "A train leaves Dover at 9 and covers 120 km in 2 hours so how fast did the train go"
    docs = [(1, f"intro text. {item} and more"), (2, item.replace("120", "450").replace("Dover", "Leeds")), (3, "A train leaves at noon"), (4, None)]
    found = find_contamination(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(7, item), (8, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 7), (2, 7)}


def test_items_of_placeholders_match_nothing(spark):
    items = spark.createDataFrame([(1, "42"), (2, "5 km in Dover"), (3, "")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "He has 9 dogs."), (2, "42"), (3, "5 km in Dover")], SCHEMA)
    assert find_contamination(docs, items).count() == 0


def test_contamination_with_small_edits(spark):
    item = "A train leaves Dover at 9 and covers 120 km in 2 hours before a guard asks how fast it went on the way to the coast"
    edits = [("covers", "then covers"), ("km in", "km"), ("Dover", "New York"), ("a guard", "the guard"), ("before a", "before"), ("2 hours", "5 6 hours")]
    docs = [(i, "some text first. " + item.replace(*edit) + " and text after it") for i, edit in enumerate(edits)]
    docs += [(10, item.replace("120", "450").replace("a guard", "one guard") + " " + item.replace("120", "70").replace("before a", "before"))]
    docs += [(20, "A train leaves Dover at 9 and then it rains"), (21, "how fast it went on the way " * 3)]
    found = find_contamination(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert sorted(r.doc_id for r in found.collect()) == [0, 1, 2, 3, 4, 5, 10]


def test_contamination_in_other_letter_case(spark):
    items = [(7, "Now tell Ann and Bob which of Dover, Leeds or York lies 120 km from Hull, where Carl and Dora met Emil"),
             (8, "Der Zug nach Bremen hat drei Wagen und jeder Wagen hat zwanzig Fenster aus Glas von der Firma im Tal")]
    docs = [(10 * i + k, case(item)) for i, item in items for k, case in enumerate([str.lower, str.upper, str.title, str.swapcase])]
    found = find_contamination(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(10 * i + k, i) for i in (7, 8) for k in range(4)]


def test_held_out_languages(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, learn_languages(docs.where(~held_out))).join(docs.where(held_out).select("doc_id", "lang"), "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert found.where("not accepted").count() == 0


def test_other_languages_are_rejected(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet")).select("doc_id", "text", "lang")
    few_words = spark.createDataFrame([(-1, "Qwx zzkj.", "en"), (-2, "Jjq", "de")], docs.schema)
    r = random.Random(3)
    letters = " ".join("".join(r.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(r.randint(2, 9))) for _ in range(400))
    finnish = "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan."
    russian = "Все люди рождаются свободными и равными в своем достоинстве и правах."
    others = [(1, letters), (2, finnish), (3, finnish[:22]), (4, russian), (5, russian[:19]), (6, " ".join([finnish] * 40))]
    found = identify_languages(spark.createDataFrame(others, SCHEMA), learn_languages(docs.unionByName(few_words)))
    assert [r.doc_id for r in found.where("accepted").collect()] == []
