"""Reference token ids computed directly with the ``tokenizers`` library."""

import struct
import zlib
from functools import cache

from tokenizers import Tokenizer

from convoqa.llm import queries
from convoqa.llm.tokenizing import resolve_tokenizer_path


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def encode_token_ids(
    text: str | None, name: str = queries.STORAGE_TOKENIZER
) -> list[int]:
    return [*library(name).encode(text or "", add_special_tokens=False).ids, 1]


def crc32(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
