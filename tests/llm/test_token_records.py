import io
import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from trendkit.llm.storage import open_folder
from trendkit.llm.token_records import (PieceEncoder, frame, parse_payload, read_frames, read_token_records,
                                        write_token_records)
from trendkit.scratch import run_folder

TEXTS = ["", None, "a  b   c\n\n d", "it's we'll DON'T 12½ x² _a_ ##", " \t\x1c\x85 é ß 기차여행 ", "word " * 9000,
         "<|endoftext|> in a text", "emoji 🙂🙂 ​ end", "same", "same"]


def test_piecewise_encoding_equals_the_tokenizer(tokenizer_file):
    encoder, plain = PieceEncoder(tokenizer_file), Tokenizer.from_file(tokenizer_file)

    @settings(max_examples=400, deadline=None)
    @given(st.text(st.characters(codec="utf-8", max_codepoint=0x2FFF) | st.sampled_from(" \t\n'.é"), max_size=40))
    def check(text):
        ids = np.frombuffer(encoder.encode(text), encoder.dtype).tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids

    check()


def test_files_round_trip_in_id_order(spark, documents, tokenizer_file):
    docs = documents([(i * 7 % 10, t) for i, t in enumerate(TEXTS)])
    folder = run_folder(spark, "tokens-test")
    index = write_token_records(docs, folder, tokenizer_file, 2)
    got = sorted(tuple(r) for r in read_token_records(index, folder).collect())
    plain, want, start = Tokenizer.from_file(tokenizer_file), [], 0
    for doc_id, text in sorted((i * 7 % 10, t) for i, t in enumerate(TEXTS)):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == want
    fs, path = open_folder(folder)
    for row in index.collect():  # the index alone finds any document
        with fs.open_input_file(f"{path}/records/{row.file}") as f:
            f.seek(row.offset)
            doc_id, ids = parse_payload(next(read_frames(io.BytesIO(f.read(row.n_bytes)))))
        assert (doc_id, len(ids)) == (row.doc_id, row.n_tokens)


def test_empty_table_and_damaged_records(spark, documents, tokenizer_file):
    folder = run_folder(spark, "tokens-test")
    index = write_token_records(documents([]), folder, tokenizer_file, 2)
    assert read_token_records(index, folder).count() == 0
    good = frame(struct.pack("<qI", 1, 0))
    for at in range(len(good)):
        with pytest.raises(ValueError):
            list(read_frames(io.BytesIO(good[:at] + bytes([good[at] ^ 1]) + good[at + 1:])))
    with pytest.raises(ValueError):
        list(read_frames(io.BytesIO(good[:-1])))
