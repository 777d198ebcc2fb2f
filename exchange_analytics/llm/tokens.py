"""Token ids for whole batches of texts, from a byte-level BPE tokenizer file.

Byte-level BPE starts a new token at every space that is followed by something
other than white space. Texts are cut there and every distinct piece is encoded
once; recently used pieces are remembered between batches.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_FILE = "byte_bpe_50k.json"

# White space as either Python or Unicode defines it.
_WHITE = "\t-\r\x1c- \x85\xa0  -     　"
_SAFE_CUT = re.compile(rf" (?=[^{_WHITE}])")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class BatchEncoder:
    """Encodes batches of texts as the tokenizer encodes each; a special token's string gives that token."""

    _by_path: dict[str, BatchEncoder] = {}

    @classmethod
    def shared(cls, path: str) -> BatchEncoder:
        """The encoder of this worker process for a tokenizer file."""
        if path not in cls._by_path:
            cls._by_path[path] = cls(path)
        return cls._by_path[path]

    @classmethod
    def release(cls) -> None:
        """Free what this worker process remembers of pieces, for the work that follows encoding."""
        cls._by_path.clear()

    def __init__(self, path: str, remembered: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self._tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self._token_bytes[number] = len(token)
        self._remembered = remembered
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the n + 1 offsets between them. Null counts as empty."""
        _, encoded, index, offsets = self._encoded_pieces(texts)
        ids = np.frombuffer(b"".join(encoded), self.dtype)
        lengths = self._counts(encoded)
        starts = np.cumsum(lengths) - lengths
        lengths = lengths[index]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        gathered = np.repeat(starts[index] - ends[:-1], lengths)
        gathered += np.arange(len(gathered))
        return ids[gathered], ends[offsets]

    def piece_counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Characters and tokens of every piece of the texts, and the n + 1 offsets of pieces by text."""
        pieces, encoded, index, offsets = self._encoded_pieces(texts)
        chars = pc.utf8_length(pieces).to_numpy().astype(np.int64) + 1
        chars[offsets[:-1]] -= 1
        return chars, self._counts(encoded)[index], offsets

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        return [len(e.ids) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _counts(self, encoded: list[bytes]) -> np.ndarray:
        return np.fromiter(map(len, encoded), np.int64, len(encoded)) // self.dtype.itemsize

    def _encoded_pieces(self, texts: pa.Array) -> tuple[pa.Array, list[bytes], np.ndarray, np.ndarray]:
        """The pieces, the ids of the distinct ones, which of those each piece is, and offsets by text."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        pieces = pc.split_pattern(texts, " ")
        flat = pieces.flatten().dictionary_encode()
        special = np.zeros(len(texts), bool)
        for token in self._special:
            special |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        if special.any() or pc.any(pc.match_substring_regex(flat.dictionary, f"^(?:[{_WHITE}]|$)")).as_py():
            # White space before a special token belongs to what precedes it, so such a text stays whole.
            cut = [[t] if whole else _SAFE_CUT.split(t) for t, whole in zip(texts.to_pylist(), special.tolist())]
            pieces = pa.array(cut, pa.list_(pa.string()))
            flat = pieces.flatten().dictionary_encode()
        offsets = pieces.offsets.to_numpy().astype(np.int64)
        offsets -= offsets[0]
        index = flat.indices.to_numpy().astype(np.int64)
        # The first piece of a text has no space before it.
        firsts = flat.dictionary.take(pa.array(index[offsets[:-1]]))
        index[offsets[:-1]] = len(flat.dictionary) + np.arange(len(texts))
        encoded = self._spaced(flat.dictionary.to_numpy(zero_copy_only=False).tolist())
        return pieces.flatten(), encoded + self._ids(firsts.to_pylist()), index, offsets

    def _spaced(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece with a space before it."""
        if len(self._recent) > self._remembered:
            self._older, self._recent = self._recent, {}
        recent, older = self._recent, self._older
        missing = [piece for piece in pieces if piece not in recent]
        if older:
            kept = {piece: older[piece] for piece in missing if piece in older}
            recent.update(kept)
            missing = [piece for piece in missing if piece not in kept]
        for start in range(0, len(missing), 20_000):
            self._learn(missing[start : start + 20_000])
        return [recent[piece] for piece in pieces]

    def _ids(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in encodings]

    def _learn(self, pieces: list[str], together: int = 200) -> None:
        # White space at either end of a piece could run into its neighbour.
        alone = [p for p in pieces if not p or p[0].isspace() or p[-1].isspace()]
        self._recent.update(zip(alone, self._ids([" " + p for p in alone])))
        if alone:
            pieces = [p for p in pieces if p and not p[0].isspace() and not p[-1].isspace()]
        if not pieces:
            return
        runs = [" " + " ".join(pieces[i : i + together]) for i in range(0, len(pieces), together)]
        ids = np.concatenate([np.array(e.ids, self.dtype) for e in self._tokenizer.encode_batch_fast(runs, add_special_tokens=False)])
        piece_ends = np.cumsum(pc.binary_length(pa.array(pieces)).to_numpy().astype(np.int64) + 1)
        cuts = (np.searchsorted(np.cumsum(self._token_bytes[ids]), piece_ends) + 1) * self.dtype.itemsize
        raw, start = ids.tobytes(), 0
        for piece, end in zip(pieces, cuts.tolist()):
            self._recent[piece] = raw[start:end]
            start = end


def with_end_token(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same documents, each with ``end_id`` after its last token."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
