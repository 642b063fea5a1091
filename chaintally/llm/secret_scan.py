"""Detect credentials in text using known regex patterns and entropy thresholds."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintally.llm.expressions import (
    let,
    prefix_sums,
    text_or_empty,
    with_struct_fields,
)


@dataclass(frozen=True)
class SecretPattern:
    """Regex rule that flags matches of `pattern` whose capture `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule that flags a run of `alphabet` if any `window`-length substring reaches `min_bits` per character.

    Random strings from smaller alphabets have lower entropy, so `narrower` pairs subsets of the alphabet with
    the thresholds for windows that use only that subset.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    narrower: tuple[tuple[str, float], ...] = ()


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# About 99% of random 20-character strings meet their alphabet's entropy threshold. The last two are base32.
KEY_ALPHABETS = (
    (string.ascii_letters + string.digits, 3.6),
    (string.ascii_lowercase + string.digits, 3.35),
    (string.ascii_uppercase + string.digits, 3.35),
    (string.ascii_lowercase + "234567", 3.3),
    (string.ascii_uppercase + "234567", 3.3),
)

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=24, min_bits=3.0),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=20,
        min_bits=3.85,
        narrower=KEY_ALPHABETS,
    ),
)

# Don't treat a long lowercase alphanumeric run as a word if it switches from digits to letters more than once.
_NO_KEY_RUN_LOOKAHEAD = (
    r"(?!.*(?<![a-z0-9])(?=[a-z0-9]{20})[a-z]*+(?:[0-9]++[a-z]++){2})"
)

# High-entropy false positives: words and identifiers, constants, numbers, UUIDs and
# placeholders.
ALLOW_LIST = (
    "^"
    + _NO_KEY_RUN_LOOKAHEAD
    + r"[_/+-]*+(?:[A-Z]?[a-z]{2,}+[0-9]{0,4}+[_/+-]*+|[0-9]++(?:[_/+-]++|$))++$",
    r"^[A-Z]?[a-z_/+-]*$",
    r"^[A-Z_/+-]*$",
    r"^[0-9_/+-]*$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i:example|placeholder|abcdefgh|0123456789)",
)

_EMPTY_SPANS_SQL = (
    "cast(array() as array<struct<start: int, priority: int, end: int, kind: string>>)"
)


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add `secrets`, an array of (kind, start, end), to `docs(text, ...)`, replacing any column of that name.

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start, then by kind in
    the order of `patterns` and `char_classes`. A pattern's span covers its full match. Spans of the same kind
    never overlap; spans of different kinds may. Entropy candidates are dropped if they contain a match for any
    `allow_list` regex. The allow list does not apply to matches of `patterns`.

    Rows are scanned independently, without a shuffle. A null or empty text has no secrets, duplicate rows
    are preserved, and empty input returns no rows.
    """

    def find_spans(text: Column) -> Column:
        span_arrays = [
            _find_pattern_spans(text, rule, priority)
            for priority, rule in enumerate(patterns)
        ]
        span_arrays += [
            _find_entropy_spans(text, rule, allow_list, priority)
            for priority, rule in enumerate(char_classes, len(span_arrays))
        ]
        sorted_spans = F.sort_array(F.concat(F.expr(_EMPTY_SPANS_SQL), *span_arrays))
        return F.transform(
            sorted_spans,
            lambda span: F.struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )

    return with_struct_fields(
        docs, F.struct(let(text_or_empty(), find_spans).alias("secrets"))
    )


def max_window_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, of any `window`-length substring of `candidate`.

    The entropy of a window is log2(w) - S / w, where S is the sum of c * log2(c) over its character counts.
    Sliding by one character changes only two counts, so S is updated incrementally. Returns null if `candidate`
    is shorter than the window.
    """

    def increment_delta(count: Column) -> Column:
        """Return the change in S when `count` is incremented by one."""
        return F.when(
            count > 0, (count + 1) * F.log2(count + 1) - count * F.log2(count)
        ).otherwise(0.0)

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        entering = step["entering"]
        leaving = step["leaving"]
        delta = increment_delta(F.get(counts, entering)) - increment_delta(
            F.get(counts, leaving) - 1
        )
        total = state["total"] + F.when(entering == leaving, 0.0).otherwise(delta)
        updated_counts = F.transform(
            counts,
            lambda n, symbol: n
            + (symbol == entering).cast("int")
            - (symbol == leaving).cast("int"),
        )
        return build_state(
            updated_counts,
            total,
            F.when(step["is_full"], F.least(state["least"], total)),
        )

    def build_steps(symbols: Column) -> Column:
        def build_step(symbol: Column, index: Column) -> Column:
            leaving = F.coalesce(F.get(symbols, index - window), F.lit(-1))
            return F.struct(
                symbol.alias("entering"),
                leaving.alias("leaving"),
                (index >= window - 1).alias("is_full"),
            )

        return F.transform(symbols, build_step)

    symbols = F.transform(
        F.split(candidate, ""),
        lambda character: F.position(character, F.lit(alphabet)) - 1,
    )
    initial_state = build_state(
        F.array_repeat(F.lit(0), len(alphabet)), F.lit(0.0), F.lit(None).cast("double")
    )
    return F.aggregate(
        let(symbols, build_steps),
        initial_state,
        slide_window,
        lambda state: F.log2(F.lit(window)) - state["least"] / window,
    )


def _find_pattern_spans(text: Column, rule: SecretPattern, priority: int) -> Column:
    return _find_regex_spans(
        text,
        rule.pattern,
        rule.group,
        lambda capture: F.length(capture) >= rule.min_length,
        rule.kind,
        priority,
    )


def _find_entropy_spans(
    text: Column, rule: CharacterClass, allow_list: Sequence[str], priority: int
) -> Column:
    def build_run_pattern(alphabet: str) -> str:
        return f"[{re.escape(alphabet)}]{{{rule.window},}}"

    def meets_threshold(candidate: Column, alphabet: str, min_bits: float) -> Column:
        runs = F.regexp_extract_all(candidate, F.lit(build_run_pattern(alphabet)), 0)
        return F.exists(
            runs, lambda run: max_window_entropy(run, alphabet, rule.window) >= min_bits
        )

    def is_secret(candidate: Column) -> Column:
        is_allowed = reduce(or_, map(candidate.rlike, allow_list), F.lit(False))
        thresholds = [(rule.alphabet, rule.min_bits), *rule.narrower]
        return ~is_allowed & reduce(
            or_, (meets_threshold(candidate, *threshold) for threshold in thresholds)
        )

    return _find_regex_spans(
        text, build_run_pattern(rule.alphabet), 0, is_secret, rule.kind, priority
    )


def _find_regex_spans(
    text: Column,
    pattern: str,
    group: int,
    predicate: Callable[[Column], Column],
    kind: str,
    priority: int,
) -> Column:
    """Return the spans of `pattern` matches whose capture `group` satisfies `predicate`.

    Offsets are computed from the cumulative lengths of the matches and the gaps between them.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        captures = (
            F.regexp_extract_all(text, F.lit(pattern), group) if group else matches
        )
        spans = F.zip_with(
            F.zip_with(matches, ends, build_span),
            captures,
            lambda span, capture: F.when(predicate(capture), span),
        )
        return F.when(F.size(matches) == 0, F.expr(_EMPTY_SPANS_SQL)).otherwise(
            F.array_compact(spans)
        )

    def build_span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        return F.struct(
            start.alias("start"),
            F.lit(priority).alias("priority"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
