"""Token ids of whole texts with a word-level memory in each Python worker.

The vocabulary's rules never join characters across white space, so a text's
ids are those of its white-space separated chunks, one after another. Arrow
splits a lot of texts and numbers its different chunks; only words that the
worker has not met lately go to the tokenizer.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tessera.llm.common import give_back

# Separators that the split takes for white space and the tokenizer doesn't.
_SEPARATORS = "[\x1c-\x1f]"
# Letters that stay one letter in lower case and under normalisation, so that they never join the punctuation after them.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ſЀ-ҁҊ-ӿ一-龥"
_WORD = f"^(?P<word>[{_LETTERS}]+)(?P<tail>[.,;:!?%$#*&|)]*)$"
WORDS = 1_000_000
JOINED, BATCH = 1000, 16


class ChunkEncoder:
    """Ids as little-endian unsigned 32-bit bytes; remembers recent words and what stands between them."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        self.splits = _splits_at_spaces(spec)
        self.lower = '"Lowercase"' in json.dumps(spec.get("normalizer"))
        self.last = _last_of_word(spec)
        self.forget()

    def forget(self) -> None:
        """Give back what the words take, at the end of a task: the worker process goes on to other work."""
        self.known, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        give_back()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, without special tokens around it."""
        if not self.splits or not texts:
            return self._whole(texts)
        column = pa.array(texts, pa.large_string())
        split = pc.utf8_split_whitespace(column)
        chunks = split.flatten().dictionary_encode()
        ids = self._chunk_ids(chunks.dictionary).take(chunks.indices)
        # A text's chunks are neighbours, so its ids are one run of bytes.
        places = np.frombuffer(ids.buffers()[1], np.int64)[: len(ids) + 1]
        ends = places[np.cumsum(pc.list_value_length(split).to_numpy())].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        out = [bytes(data[a:b]) for a, b in zip([0, *ends], ends, strict=False)]
        for at in pc.indices_nonzero(pc.match_substring_regex(column, _SEPARATORS)).to_pylist():
            out[at] = self._whole([texts[at]])[0]
        return out

    def _whole(self, texts: list[str]) -> list[bytes]:
        parts = (texts[at : at + BATCH] for at in range(0, len(texts), BATCH))  # the library's results take much memory
        return [np.array(e.ids, "<u4").tobytes() for part in parts for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]

    def _chunk_ids(self, chunks: pa.Array) -> pa.Array:
        """The ids of different chunks; a word of plain letters is looked up apart from the punctuation after it."""
        cut = pc.extract_regex(chunks, _WORD)
        word, tail = pc.struct_field(cut, "word"), pc.struct_field(cut, "tail")
        parts = pa.concat_arrays([pc.coalesce(pc.ascii_lower(word) if self.lower else word, chunks), pc.coalesce(tail, pa.scalar("", tail.type))])
        parts = parts.dictionary_encode()
        ids = self._recall(parts.dictionary).take(parts.indices)
        return pc.binary_join_element_wise(ids[: len(chunks)], ids[len(chunks) :], pa.scalar(b"", ids.type))

    def _recall(self, parts: pa.Array) -> pa.Array:
        """The ids of different words and other parts of chunks; those not known are encoded and remembered."""
        at = pc.index_in(parts, value_set=self.known)
        new = parts.filter(pc.is_null(at))
        if len(new):
            known, ids = pa.concat_arrays([self.known, new]), pa.concat_arrays([self.ids, self._learn(new)])
            places = at.to_numpy(zero_copy_only=False)
            at = np.where(np.isnan(places), len(self.known) - 1 + np.cumsum(np.isnan(places)), places).astype(np.int64)
            self.known, self.ids = known, ids
        found = self.ids.take(pa.array(at))
        if len(self.known) > WORDS:
            self.known, self.ids = parts, found
        return found

    def _learn(self, new: pa.Array) -> pa.Array:
        """Words of plain letters are encoded many at a time, told apart by the tokens that end a word."""
        plain = pc.match_substring_regex(new, f"^[{_LETTERS}]+$").to_numpy(zero_copy_only=False)
        if self.last is None:
            plain[:] = False
        ids = np.empty(len(new), object)
        words = new.filter(pa.array(plain)).to_pylist()
        joined = [" ".join(words[at : at + JOINED]) for at in range(0, len(words), JOINED)]
        found = np.frombuffer(b"".join(self._whole(joined)), "<u4")
        ends = (4 * np.flatnonzero(self.last[found]) + 4).tolist() if joined else []
        data = found.tobytes()
        ids[plain] = [data[a:b] for a, b in zip([0, *ends], ends, strict=False)] if len(ends) == len(words) else self._whole(words)
        ids[~plain] = self._whole(new.filter(pa.array(~plain)).to_pylist())
        return pa.array(ids, pa.large_binary())


def _last_of_word(spec: dict) -> np.ndarray | None:
    """By id, whether a token ends a word; None where the vocabulary doesn't tell."""
    suffix, vocab = spec["model"].get("end_of_word_suffix"), spec["model"]["vocab"]
    if not suffix:
        return None
    out = np.zeros(max(vocab.values()) + 1, bool)
    out[[at for token, at in vocab.items() if token.endswith(suffix)]] = True
    return out


def _splits_at_spaces(spec: dict) -> bool:
    """Whether this tokenizer drops white space between words and never joins over it."""
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    split = next((s for s in steps if s["type"] == "Split"), None)
    spaced = any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec.get("added_tokens", []))
    return bool(split and split["behavior"] == "Removed" and split["invert"] and r"[^\s\p{L}\p{N}]+" in split["pattern"].get("Regex", "")) and not spaced


@lru_cache(maxsize=4)
def encoder(path: str) -> ChunkEncoder:
    """One encoder a file and worker process, kept between tasks, which let it :meth:`~ChunkEncoder.forget` their words."""
    return ChunkEncoder(path)
