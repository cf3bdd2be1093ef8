"""Token counts of a document's sections from a single encoding of the whole document.

A document is encoded once; the byte spans of its tokens are then joined with the
spans of its sections. A token that crosses a boundary goes where ``rule`` says:

* ``start``: to the section that holds its first byte;
* ``most``: to the section that holds most of its bytes, the earlier one on a tie.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from settlekit.llm.words import small_batches

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
# White space (as in the pattern) so long that the pattern's search would run out of stack.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")


@lru_cache(maxsize=1)
def load_encoding(ranks: bytes):
    """The encoding of a rank file's content, and the number of bytes of each token."""
    import tiktoken

    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
    sizes = np.zeros(max(merges.values()) + 1, np.int64)
    for token, rank in merges.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={}), sizes


def encode(encoding, text: str) -> list[int]:
    """The tokens of a text, however long its runs of white space are.

    The pattern makes one piece of such a run, but for its last character if a word follows;
    long runs are cut out there and encoded as that piece.
    """
    tokens, at = [], 0
    for blank in LONG_BLANK.finditer(text):
        stop = blank.end() - (blank.end() < len(text))
        tokens += encoding.encode_ordinary(text[at : blank.start()])
        tokens += encoding._encode_single_piece(text[blank.start() : stop])
        at = stop
    return tokens + encoding.encode_ordinary(text[at:])


def count_by_section(sizes: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section; ``sizes`` are the tokens' bytes, ``ends`` the sections' last bytes plus one."""
    stop = np.cumsum(sizes)
    start = stop - sizes
    home = np.searchsorted(ends, start, "right")
    if rule == "most":
        begins = np.concatenate([[0], ends[:-1]])
        share = np.minimum(stop, ends[home]) - start
        for i in np.flatnonzero(stop > ends[home]):
            for other in range(home[i] + 1, int(np.searchsorted(ends, stop[i] - 1, "right")) + 1):
                held = min(stop[i], ends[other]) - begins[other]
                if held > share[i]:
                    home[i], share[i] = other, held
    return np.bincount(home, minlength=len(ends))


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rule: str = "start",
                 ranks_path: str | None = None) -> DataFrame:
    """Per line of every text: section (from 0), n_bytes, n_tokens, and doc_tokens of the whole text.

    Sections are the text's lines, each with the line feed that ends it, so they cover
    the text and their tokens add up to the document's. A null or empty text is one
    empty section. ``ranks_path`` is a rank file, by default that in TOKENIZER_DIR; its
    content is sent to the executors once.
    """
    if rule not in ("start", "most"):
        raise ValueError(f"unknown rule: {rule}")
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    names = ["doc", "section", "n_bytes", "n_tokens", "doc_tokens"]

    def count(batches):
        encoding, lengths = load_encoding(ranks.value)
        for batch in small_batches(batches, 1):
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows, sections, sizes, tokens, totals = [], [], [], [], []
                for i, text in enumerate(part.column(1).to_pylist()):
                    data = (text or "").encode()
                    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 0x0A) + 1
                    if not len(ends) or ends[-1] < len(data):
                        ends = np.append(ends, len(data))
                    ids = np.asarray(encode(encoding, text or ""), np.int64)
                    found = count_by_section(lengths[ids], ends, rule)
                    rows.append(np.full(len(ends), i))
                    sections.append(np.arange(len(ends), dtype=np.int32))
                    sizes.append(np.diff(ends, prepend=0))
                    tokens.append(found)
                    totals.append(np.full(len(ends), len(ids)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(np.concatenate(rows))), *(pa.array(np.concatenate(x)) for x in (sections, sizes, tokens, totals))], names)

    kind = dict(docs.dtypes)[id_col]
    return docs.select(id_col, text_col).mapInArrow(
        count, f"doc {kind}, section int, n_bytes long, n_tokens long, doc_tokens long").withColumnRenamed("doc", id_col)
