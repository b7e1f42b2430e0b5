"""Shared tokenizer utilities for locating vocabulary files and serializing token ids."""

import os
from itertools import pairwise

import numpy as np

# Token ids are serialized as binary values of packed little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")


def tokenizer_file_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


def serialize_token_slices(ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Serialize each slice of ``ids`` between consecutive ``offsets`` to bytes."""
    packed = ids.astype(ID_TYPE).tobytes()
    return [
        packed[start:end]
        for start, end in pairwise((offsets * ID_TYPE.itemsize).tolist())
    ]
