"""Find credentials in texts.

An Aho-Corasick automaton runs over each text once and finds the keywords that
credentials start with. Only at those places is a regular expression tried,
anchored at the keyword. Long hexadecimal strings have no keyword; since each
of them covers one of every 32 characters, only those characters are looked
at, and the expression is tried around the hexadecimal ones.

Tokens that carry a checksum count only if it is right: GitHub and npm tokens
end in the CRC-32 of their random part, in base 62.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from txnguard.llm.wordarrays import map_texts, small_batches

#: The kinds of spans, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")

_HEX = "0123456789abcdef"
_HEX_LENGTH = 32
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

# Keywords in lower case, by kind.
_KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
}
_PATTERNS = {
    "assign": re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
    "github": re.compile(r"gh[opusr]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])"),
    "npm": re.compile(r"npm_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])"),
}
_SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in _KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def base62_checksum(random_part: str) -> str:
    """The six characters that a token with this random part ends in."""
    value, digits = zlib.crc32(random_part.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


def _counts(kind: str, match: re.Match) -> bool:
    """Whether a match is a credential of its kind."""
    if kind == "assign":
        return len(match[1]) >= 8
    if kind == "access":
        return len(match[0]) >= 16
    return base62_checksum(match[1]) == match[2]


def _hex_strings(text: str) -> Iterator[tuple[str, int, int]]:
    done = 0
    for sampled in _PATTERNS["hex"].finditer(text[_HEX_LENGTH - 1::_HEX_LENGTH]):
        for i in range(*sampled.span()):
            at = _HEX_LENGTH * (i + 1) - 1
            if at >= done:
                before = text[at - _HEX_LENGTH + 1:at]
                run = _PATTERNS["hex"].match(text, at - len(before) + len(before.rstrip(_HEX)))
                done = run.end()
                if done - run.start() >= _HEX_LENGTH:
                    yield "hex", run.start(), done


def spans(text: str | None, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """The credentials of a text as (kind, start, end), by start; ends are exclusive.

    Matches of one kind don't overlap: the search for the next one goes on
    behind the last, also if that was too short to count.
    """
    if not text:
        return []
    found, done = list(_hex_strings(text)), dict.fromkeys(KINDS, 0)
    # Only ASCII letters change case, so positions stay.
    for last, (kind, length) in automaton.iter(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")):
        start = last + 1 - length
        if start >= done[kind] and (match := _PATTERNS[kind].match(text, start)):
            done[kind] = match.end()
            if _counts(kind, match):
                found.append((kind, start, match.end()))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def find_secrets(docs: DataFrame, text_col: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Every row of ``docs`` as struct ``document``, with its credentials as ``spans``.

    A span has a kind, a start and an exclusive end, counted in code points.
    Null and empty texts have none; repeated rows are scanned like others.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in small_batches(batches, "text"):
            found = [[{"kind": k, "start": s, "end": e} for k, s, e in spans(text, automaton)]
                     for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("document"), pa.array(found, _SPAN)], ["document", "spans"])

    return map_texts(docs, scan, "spans array<struct<kind: string, start: bigint, end: bigint>>", text_col, keep)
