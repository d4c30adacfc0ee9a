"""Shard files of a data folder, against an encoding of every text by the tokenizers library."""

from __future__ import annotations

import json
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from loglens.llm import training_shards
from loglens.llm.bpe import default_tokenizer
from loglens.llm.staging import read_documents


def test_shard_files_hold_every_text_where_the_list_says(spark, sf0001):
    rows = training_shards.training_sequences(spark, sf0001).collect()
    assert [r.slot for r in rows] == list(range(len(rows))) != []
    files = {
        folder: [bytes(f.content) for f in spark.read.format("binaryFile").load(folder).collect()]
        for folder in {r.folder for r in rows}
    }
    sequences = {}
    for r in rows:
        (content,) = files[r.folder]
        size = r.n_tokens * training_shards.ID_BYTES
        sequences[r.slot] = np.frombuffer(content[r.byte_offset : r.byte_offset + size], dtype="<u2")
        assert len(sequences[r.slot]) == r.n_tokens and content[r.byte_offset + size :][: training_shards.ID_BYTES] == b"\0\0"
    assert sum(len(content) for (content,) in files.values()) == sum((r.n_tokens + 1) * training_shards.ID_BYTES for r in rows)

    encoder = Tokenizer.from_file(default_tokenizer())
    texts = {r.doc_id: r.text or "" for r in read_documents(spark, sf0001).collect()}
    expected = {i: [*encoder.encode(text, add_special_tokens=False).ids, training_shards.END_TOKEN] for i, text in texts.items()}
    # Every document is in the sequences that name it, and the files hold these tokens and no others.
    total = Counter(np.concatenate(list(sequences.values())).tolist())
    filling = total - sum(map(Counter, expected.values()), Counter())
    assert filling.keys() <= {training_shards.END_TOKEN} and sum(total.values()) == sum(r.n_tokens for r in rows)
    assert {i for r in rows for i in r.doc_ids} == texts.keys()
    for r in rows:
        tokens = " ".join(map(str, ["", *sequences[r.slot].tolist(), ""]))
        for i in r.doc_ids[1:-1]:  # the first and the last may go on in other sequences
            assert " ".join(map(str, ["", *expected[i], ""])) in tokens


def test_writing_shards_leaves_no_shuffled_copy_of_the_tokens(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(n, 1000, rng.bytes(2000), [n]) for n in range(600)]
    sequences = spark.createDataFrame(rows, "sequence long, n_tokens int, tokens binary, doc_ids array<long>")
    placed = training_shards.with_places(sequences, shard_sequences=50)
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def shuffled() -> dict[Path, int]:
        return {file: file.stat().st_size for folder in folders for file in Path(folder).rglob("shuffle_*.data")}

    before = shuffled()
    training_shards.write_shards(placed, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("shard=*/part-*"))
    assert [file.stat().st_size for file in files] == [50 * 2002] * 12

    def left() -> int:
        return sum(size for file, size in shuffled().items() if file not in before)

    until = time.monotonic() + 20  # Spark deletes the files in the background
    while left() > 100_000 and time.monotonic() < until:
        time.sleep(0.2)
    assert left() <= 100_000


def test_ids_too_large_for_two_bytes_stop_the_job(spark, tmp_path):
    """A made-up vocabulary with one token number beyond 65,535."""
    with open(default_tokenizer(), encoding="utf-8") as file:
        tokenizer = json.load(file)
    tokenizer["added_tokens"].append(tokenizer["added_tokens"][0] | {"id": 70_000, "content": "<|far|>"})
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(tokenizer), encoding="utf-8")
    with pytest.raises(Exception, match="do not fit"):
        training_shards.pack_sequences(spark.createDataFrame([(1, "text")], "doc_id long, text string"), str(path)).count()
