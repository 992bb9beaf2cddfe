"""Binary packing of token ids, and a cache that encodes each distinct piece of text once.

Ids are packed into a binary value as little-endian unsigned 32-bit integers, the layout that
training data loaders memory-map.
"""

import os
import struct
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc

ID_BYTES = 4
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_CACHE_BYTES = 32 << 20
_ENCODE_BATCH_SIZE = 8192


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(directory, name)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def unpack_ids(packed: bytes) -> list[int]:
    """Unpack token ids from the output of ``pack_ids``."""
    return list(struct.unpack(f"<{len(packed) // ID_BYTES}I", packed))


class PieceCache:
    """A cache of the packed ids that ``encode`` returns for pieces of text.

    When full, it evicts the newest half of its entries, as frequent pieces tend to be seen first.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]) -> None:
        self._encode = encode
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode_texts(self, texts: pa.ListArray) -> pa.BinaryArray:
        """Return the concatenated packed ids for each list of pieces."""
        num_cached = len(self._pieces)
        dict_array = pa.concat_arrays([self._pieces, texts.values]).dictionary_encode()
        new_batches = [
            self._encode(
                dict_array.dictionary.slice(start, _ENCODE_BATCH_SIZE).to_pylist()
            )
            for start in range(
                num_cached, len(dict_array.dictionary), _ENCODE_BATCH_SIZE
            )
        ]
        ids = pa.concat_arrays(
            [self._ids, *(pa.array(batch, pa.binary()) for batch in new_batches)]
        )
        self._pieces, self._ids = dict_array.dictionary, ids
        while self._pieces.nbytes + self._ids.nbytes > _CACHE_BYTES:
            half = len(self._ids) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        piece_ids = pa.ListArray.from_arrays(
            texts.offsets, ids.take(dict_array.indices[num_cached:])
        )
        return pc.binary_join(piece_ids, b"")
