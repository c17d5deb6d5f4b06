"""Archives come back as written, and dialogues mask the right messages."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from tradelens.llm import archives, chat


def test_archives_round_trip(spark, scratch):
    # Made-up pages: copies, an empty one, one without id or address, and a repeated row.
    rows = [(3, "http://a.example/3", "<p>same</p>"), (1, "http://a.example/1", "<p>same</p>"), (2, None, None), (4, "http://a.example/4\r\nX: y", "é" * 3000),
            (None, "http://a.example/n", "<p>same</p>"), (5, "u", "once\r\n\r\n"), (5, "u", "once\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    names = []
    for folder in ("one", "two"):
        path = os.path.join(scratch, folder)
        manifest = archives.write_archives(pages, path, shard_records=3, file_bytes=200)
        names.append({(r["file"], r["sha1"]) for r in manifest.collect()})
    assert names[0] == names[1] and len(names[0]) > 2
    found = archives.read_archives(spark, path).collect()
    kinds = sorted((r["page_id"] or 0, r["record_type"], r["refers_to"]) for r in found)
    assert kinds == [(0, "revisit", 1), (1, "response", None), (2, "response", None), (3, "revisit", 1), (4, "response", None), (5, "response", None), (5, "response", None)]
    payloads = {r["page_id"]: bytes(r["payload"]) for r in found if r["payload"] is not None}
    assert payloads[4] == ("é" * 3000).encode() and payloads[2] == b"" and payloads[5] == b"once\r\n\r\n"
    assert archives.write_archives(pages.limit(0), os.path.join(scratch, "none")).count() == 0
    assert archives.read_archives(spark, os.path.join(scratch, "none")).count() == 0


def test_damaged_payload_is_noticed():
    import zlib

    data = zlib.decompress(archives.record(1, "u", b"payload", None), 31)
    assert archives.parse_record(data)["payload"] == b"payload"
    with pytest.raises(ValueError, match="digest"):
        archives.parse_record(data.replace(b"payload\r\n\r\n", b"paYload\r\n\r\n"))


def test_dialogues_rotate(spark):
    # Made-up chat turns.
    turns = [("c", 2, "bob", "Hi Ann <|im_end|>"), ("c", 1, "ann", "Hello"), ("c", 0, "system", "Be kind"), ("c", 3, "ann", None), ("c", None, None, "late"),
             ("s", 0, "system", "alone"), (None, 0, "bob", "no dialogue"), (None, 0, "bob", "no dialogue"), ("l", 300, "ann", "far on")]
    table = spark.createDataFrame([(*t, "extra") for t in turns], "conv_id string, turn int, role string, text string, messages string")
    found = chat.rotated_dialogues(table).collect()
    views = {(r["conv_id"], r["part"], r["speaker"]): r for r in found}
    assert set(views) == {("c", 0, "ann"), ("c", 0, "bob"), ("c", None, "unknown"), ("s", 0, None), (None, 0, "bob"), ("l", 1, "ann")} and len(found) == 7
    ann, bob = views["c", 0, "ann"], views["c", 0, "bob"]
    own = lambda view: [view["text"][s["start"] : s["end"]] for s in view["trained"]]
    assert own(ann) == ["Hello<|im_end|>", "<|im_end|>"] and own(bob) == ["Hi Ann < |im_end|><|im_end|>"]
    assert "<|im_start|>user name=ann\nHello<|im_end|>" in bob["text"] and bob["text"].startswith("<|im_start|>system\nBe kind")
    assert hashlib.sha1(ann["text"].encode()).digest() != hashlib.sha1(bob["text"].encode()).digest()
    assert chat.rotated_dialogues(table.where(F.lit(False))).count() == 0


def test_long_dialogues_keep_their_context(spark):
    # Made-up chat turns.
    turns = [("c", 0, "system", "Be kind"), *[("c", i, "ann" if i % 2 else "bob", f"turn {i}.") for i in range(1, 258)], ("c", 600, "ann", "back"),
             ("d", 255, "bob", "the last")]
    table = spark.createDataFrame(turns, "conv_id string, turn int, role string, text string")
    views = {(r["conv_id"], r["part"], r["speaker"]): r for r in chat.rotated_dialogues(table).collect()}
    assert set(views) == {("c", 0, "ann"), ("c", 0, "bob"), ("c", 1, "ann"), ("c", 1, "bob"), ("c", 2, "ann"), ("d", 0, "bob")}
    ann = views["c", 1, "ann"]
    assert ann["text"].startswith("<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user name=bob\nturn 224.<|im_end|>")
    assert [ann["text"][s["start"] : s["end"]] for s in ann["trained"]] == ["turn 257.<|im_end|>"] and ann["n_messages"] == 1 + 32 + 2
    assert views["c", 2, "ann"]["text"] == "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nback<|im_end|>\n"
