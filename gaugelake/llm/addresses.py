"""Browser-style normalization of URL hosts and paths, using only DataFrame functions.

Equivalent URLs can differ in percent-encoding, backslashes, dot segments, or Unicode versus Punycode
hosts. A filter must normalize them all to a canonical form, or any variant can bypass it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures the host and path, skipping scheme, userinfo and port. Browsers accept any number of slashes after http(s).
_URL_PATTERN = (
    r"^\s*(?:(?i:https?):/*|(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?"
    r"(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::\d*)?([^?#]*)"
)
_IP_ADDRESS_PATTERN = r"^(\[.*\]|[0-9.]+)$"
# The full stop, and its ideographic, full-width and half-width forms.
_LABEL_SEPARATOR_PATTERN = "[.。．｡]"
# Captures a Punycode label's basic code points and the digits that encode its non-ASCII characters.
_PUNYCODE_PATTERN = r"^xn--(?=.{1,59}$)(?:([a-z0-9-]*)-)?([a-z0-9]+)$"
# Punycode digits and parameters (RFC 3492).
_PUNYCODE_DIGITS = "abcdefghijklmnopqrstuvwxyz0123456789"
_BASE = 36
_T_MIN = 1
_T_MAX = 26
_SKEW = 38
_DAMP = 700
_INITIAL_BIAS = 72
_INITIAL_POINT = 128
_DECODER_STATE_SCHEMA = "struct<text: string, point: long, at: long, delta: long, weight: long, k: long, bias: long, damp: long>"


def host_labels(url: Column) -> Column:
    """Return a URL's host labels, percent-decoded, lowercased and in Unicode. An IP address is a single label."""

    def split_labels(host: Column) -> Column:
        return F.when(host.rlike(_IP_ADDRESS_PATTERN), F.array(host)).otherwise(
            F.transform(F.split(host, _LABEL_SEPARATOR_PATTERN), _decode_punycode)
        )

    return F.array_remove(
        _bind_once(F.lower(_percent_decode(_extract_url_part(url, 1))), split_labels),
        "",
    )


def path_segments(url: Column) -> Column:
    """Return a URL's non-empty path segments, percent-decoded and with ``.`` and ``..`` resolved."""

    def resolve_dot_segments(segments: Column) -> Column:
        def apply_segment(path: Column, segment: Column) -> Column:
            parent = F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0)))
            return F.when(segment == "..", parent).otherwise(
                F.concat(path, F.array(segment))
            )

        resolved = F.aggregate(segments, F.array().cast("array<string>"), apply_segment)
        return F.when(F.array_contains(segments, ".."), resolved).otherwise(segments)

    segments = F.split(_percent_decode(F.rtrim(_extract_url_part(url, 2))), "/")
    return _bind_once(
        F.array_remove(F.array_remove(segments, ""), "."), resolve_dot_segments
    )


def _extract_url_part(url: Column, group: int) -> Column:
    """Extract a URL capture group, treating backslashes as slashes and ignoring tabs and line breaks as browsers do."""
    return F.regexp_extract(F.translate(url, "\\\t\r\n", "/"), _URL_PATTERN, group)


def _percent_decode(text: Column) -> Column:
    """Decode percent escapes, preserving plus signs and any percent sign that does not start a valid escape."""
    escaped = F.replace(
        F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"), F.lit("+"), F.lit("%2B")
    )
    return F.url_decode(escaped)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value`` through a lambda variable, so it is evaluated once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _decode_punycode(label: Column) -> Column:
    """Decode a Punycode label by folding over its digits. Malformed and non-Punycode labels are returned unchanged."""
    initial_state = _make_decoder_state(
        F.regexp_extract(label, _PUNYCODE_PATTERN, 1),
        _INITIAL_POINT,
        0,
        0,
        1,
        _BASE,
        _INITIAL_BIAS,
        _DAMP,
    )
    digits = F.regexp_extract_all(
        F.regexp_extract(label, _PUNYCODE_PATTERN, 2), F.lit("."), 0
    )
    return F.coalesce(
        F.when(
            label.rlike(_PUNYCODE_PATTERN),
            F.aggregate(digits, initial_state, _consume_digit)["text"],
        ),
        label,
    )


def _make_decoder_state(*fields: Column | int) -> Column:
    return F.struct(
        *(F.lit(field).alias(str(index)) for index, field in enumerate(fields))
    ).cast(_DECODER_STATE_SCHEMA)


def _consume_digit(state: Column, character: Column) -> Column:
    """Accumulate a digit into ``delta``. A digit below the threshold completes it and inserts the encoded code point."""
    text = state["text"]
    digit = F.position(character, F.lit(_PUNYCODE_DIGITS)) - 1
    threshold = F.least(
        F.greatest(state["k"] - state["bias"], F.lit(_T_MIN)), F.lit(_T_MAX)
    )
    # Cap the weight to prevent overflow on malformed labels; no valid code point needs a larger one.
    weight = F.least(state["weight"] * (_BASE - threshold), F.lit(1 << 32))
    delta = state["delta"] + digit * state["weight"]
    num_positions = F.length(text) + 1
    continuation_state = _make_decoder_state(
        text,
        state["point"],
        state["at"],
        delta,
        weight,
        state["k"] + _BASE,
        state["bias"],
        state["damp"],
    )

    code_point = state["point"] + F.floor((state["at"] + delta) / num_positions)
    position = (state["at"] + delta) % num_positions
    is_valid_code_point = (code_point < 0xD800) | code_point.between(0xE000, 0x10FFFF)
    decoded_char = F.decode(
        F.unhex(F.lpad(F.hex(F.when(is_valid_code_point, code_point)), 8, "0")),
        "UTF-32",
    )
    updated_text = F.concat(
        F.left(text, position), decoded_char, F.substr(text, position + 1)
    )
    damped_delta = F.floor(delta / state["damp"])
    bias = _adapt_bias(damped_delta + F.floor(damped_delta / num_positions))
    return F.when(
        digit < threshold,
        _make_decoder_state(
            updated_text, code_point, position + 1, 0, 1, _BASE, bias, 2
        ),
    ).otherwise(continuation_state)


def _adapt_bias(delta: Column) -> Column:
    divisor = _BASE - _T_MIN

    def compute_bias(delta: Column) -> Column:
        steps = sum(
            (delta >= (divisor * _T_MAX // 2 + 1) * divisor**power).cast("int")
            for power in range(5)
        )
        scaled_delta = F.floor(delta / F.pow(F.lit(divisor), steps))
        return _BASE * steps + _bind_once(
            scaled_delta, lambda x: F.floor((divisor + 1) * x / (x + _SKEW))
        )

    return _bind_once(delta, compute_bias)
