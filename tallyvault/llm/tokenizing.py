"""Turning texts into token ids inside tasks, with a published vocabulary."""

import base64
import json
import os
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyvault.llm.tasks import Words, offsets_of

# The split pattern of byte-level rank files, and that of vocabularies which drop white space.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# The steps of a word-level tokenizer, as its file states them. None of them looks across white space.
WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_LEVEL_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_LEVEL_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Printable Latin-1, which NFC leaves alone and whose case and classes are the same in every version of Unicode.
_PLAIN_WORD = re.compile("[!-~¡-ÿ]*")
_PIECE = regex.compile(WORD_LEVEL_PATTERN)

# A worker remembers the ids of about so many words of at most such length, some 150 MB in all.
REMEMBERED_WORDS = 1_000_000
REMEMBERED_LENGTH = 40


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


@dataclass(frozen=True)
class Vocabulary:
    """The content of a ``.json`` file of the tokenizers library or of a ``.tiktoken`` rank file.

    With ``parse_special``, the string of a special token within a text becomes that token; otherwise it is
    ordinary text, so that no text can forge a separator.
    """

    content: str
    parse_special: bool = False

    @classmethod
    def read(cls, path: str, parse_special: bool = False) -> "Vocabulary":
        return cls(Path(path).read_text(encoding="utf-8"), parse_special)


class Encoder:
    """Encodes whole texts with a vocabulary of ``size`` ids, adding no special tokens."""

    def __init__(self, ids_of: Callable[[str], list[int]], size: int):
        self._ids_of, self.size = ids_of, size

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets of each text's. A null text has none."""
        return _unpack_ids(
            pa.array(
                map(self._packed, texts.fill_null("").to_pylist()), pa.large_binary()
            )
        )

    def encode_documents(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and how many each has with it."""
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1

    def _packed(self, text: str) -> bytes:
        return array("I", self._ids_of(text)).tobytes()


class WordEncoder(Encoder):
    """For a word-level tokenizer, where a text's ids are those of its words in a row.

    Each distinct word is encoded once and remembered, which gives the same ids several times faster. Plain words
    are remembered by their lower-cased pieces too, and these go straight to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(partial(_encode_text, tokenizer), tokenizer.get_vocab_size())
        self._model = tokenizer.model
        self._byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        added = [
            re.escape(token.content.lower())
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._added_token = re.compile("|".join(added) or "(?!)")
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._remembered) > REMEMBERED_WORDS:
            # Frequent words are met early, so the older half is the one worth keeping.
            self._remembered = dict(
                islice(self._remembered.items(), REMEMBERED_WORDS // 2)
            )
        words = Words.split(texts)
        recall = self._remembered.get
        packed = pa.array(
            [recall(word) or self._learn(word) for word in words.distinct()],
            pa.large_binary(),
        )
        ids, offsets = _unpack_ids(packed.take(words.codes))
        return ids, offsets[words.offsets]

    def _learn(self, word: str) -> bytes:
        lowered = word.lower()
        if not _PLAIN_WORD.fullmatch(word) or self._added_token.search(lowered):
            return self._remember(word, self._packed(word))
        pieces = [lowered] if lowered.isalpha() else _PIECE.findall(lowered)
        return self._remember(
            word,
            b"".join(
                [self._remembered.get(piece) or self._merge(piece) for piece in pieces]
            ),
        )

    def _merge(self, piece: str) -> bytes:
        spelled = (
            piece if piece.isascii() else self._byte_level.pre_tokenize_str(piece)[0][0]
        )
        return self._remember(
            piece,
            array("I", [token.id for token in self._model.tokenize(spelled)]).tobytes(),
        )

    def _remember(self, word: str, ids: bytes) -> bytes:
        if len(word) <= REMEMBERED_LENGTH:
            self._remembered[word] = ids
        return ids


@lru_cache(maxsize=2)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """The encoder that all tasks of this worker process share."""
    if not vocabulary.content.lstrip().startswith("{"):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, vocabulary.content.splitlines())
        }
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return Encoder(encoding.encode_ordinary, encoding.n_vocab)
    tokenizer = Tokenizer.from_str(vocabulary.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = not vocabulary.parse_special
    if _is_word_level(json.loads(vocabulary.content)):
        return WordEncoder(tokenizer)
    return Encoder(partial(_encode_text, tokenizer), tokenizer.get_vocab_size())


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _is_word_level(definition: dict) -> bool:
    return (
        (definition["normalizer"] or {}).get("normalizers") == WORD_LEVEL_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == WORD_LEVEL_PRE_TOKENIZERS
        and all(
            token["content"].split() == [token["content"]]
            for token in definition["added_tokens"]
        )
        and not definition["model"].get("dropout")
    )


def _unpack_ids(packed: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    offsets = offsets_of(pc.binary_length(packed).to_numpy() // 4)
    return np.frombuffer(packed.buffers()[2] or b"", np.uint32, offsets[-1]), offsets
