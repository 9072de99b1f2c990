"""The fill-in-the-middle transformation (Bavarian et al., 2022), used to train a model for infilling.

A text is split into three parts at two random boundaries, and the middle is moved to the end after a
sentinel. All unit boundaries in a batch of texts are stored in one :class:`BoundarySet`. Two rank
queries count a text's units and two select queries give its split points. Only these numbers are
returned to the JVM, which generates the random values and reorders the parts. There is no shuffle, and
the random values depend only on the seed and id, so a retried task produces the same rows.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.batches import iter_chunk_slices
from gaugelake.llm.boundaries import BoundarySet
from gaugelake.llm.frames import (
    PassthroughFrame,
    expose_package_to_workers,
    seeded_random_ints,
    sanitize_utf8,
)
from gaugelake.llm.words import concat_texts

PLAIN, PSM, SPM = "plain", "psm", "spm"

_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_SPLIT_FIELDS = ("n", "prefix_end", "middle_end")


class Sentinels(NamedTuple):
    """Sentinel tokens that mark the start of the prefix, suffix and middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def check(self) -> None:
        """Raise ``ValueError`` if sentinels contain one another or can overlap, making the output ambiguous."""
        is_nested = any(left in right for left, right in permutations(self, 2))
        pairs = product(self, repeat=2)
        if is_nested or any(
            right.startswith(left[i:])
            for left, right in pairs
            for i in range(1, len(left))
        ):
            raise ValueError(
                f"the sentinels {tuple(self)} can be mistaken for one another"
            )


def _find_word_ends(characters: np.ndarray) -> np.ndarray:
    is_space = _IS_SPACE[characters]
    return ~is_space & np.append(is_space[1:], True)


# Per unit type, a function that flags unit ends from each character's first byte. A text's last character always ends a unit.
UNITS: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "word": _find_word_ends,
    "line": lambda characters: characters == ord("\n"),
    "character": lambda characters: np.ones(len(characters), bool),
}


def fill_in_middle(
    docs: DataFrame,
    percent: int = 50,
    spm_percent: int = 80,
    unit: str = "word",
    seed: int = 42,
    sentinels: Sentinels = Sentinels(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each text's unit count ``n``, its ``form``, ``prefix_chars``, ``middle_chars`` and the ``output``.

    About ``percent`` of the texts are transformed: ``spm_percent`` of those to suffix-prefix-middle order
    and the rest to prefix-suffix-middle. A ``word`` includes its leading whitespace, and trailing
    whitespace is a separate unit. Equal split points give an empty middle. A text that is empty or
    contains a sentinel stays ``plain``, with null lengths. Null texts and ids are treated as empty
    strings, duplicate rows get the same output, and a text of any length can be split at any boundary.
    """
    sentinels.check()
    expose_package_to_workers(docs.sparkSession)
    find_unit_ends = UNITS[unit]

    def split_batch(
        texts: pa.Array, first_rand: pa.Array, second_rand: pa.Array
    ) -> pa.Array:
        random_ints = np.stack([first_rand.to_numpy(), second_rand.to_numpy()])
        splits = [
            _compute_split_points(texts[rows], random_ints[:, rows], find_unit_ends)
            for rows in iter_chunk_slices(texts)
        ]
        return pa.StructArray.from_arrays(
            list(np.hstack([np.zeros((len(_SPLIT_FIELDS), 0), np.int64), *splits])),
            _SPLIT_FIELDS,
        )

    passthrough = PassthroughFrame(
        docs, id=F.col(id_col), text=F.coalesce(sanitize_utf8(text_col), F.lit(""))
    )
    text, (first_rand, second_rand, sample_rand, order_rand) = F.col(
        "text"
    ), seeded_random_ints(seed, F.col("id"), 4)
    split_udf = F.arrow_udf(
        split_batch, ", ".join(f"{name} bigint" for name in _SPLIT_FIELDS)
    ).asNondeterministic()
    has_sentinel = F.greatest(*(text.contains(sentinel) for sentinel in sentinels))
    form = F.when(
        (text == "") | (sample_rand % 100 >= percent) | has_sentinel, PLAIN
    ).when(order_rand % 100 < spm_percent, SPM)
    df = passthrough.frame.withColumn(
        "cuts", split_udf(text, first_rand, second_rand)
    ).withColumn("form", form.otherwise(PSM))

    n, prefix_end, middle_end = (F.col("cuts")[name] for name in _SPLIT_FIELDS)
    prefix = F.lit(sentinels.prefix), F.left(text, prefix_end)
    middle = F.lit(sentinels.middle), F.substr(
        text, prefix_end + 1, middle_end - prefix_end
    )
    suffix = F.lit(sentinels.suffix), F.substr(text, middle_end + 1)
    form = F.col("form")
    output = F.when(form == PSM, F.concat(*prefix, *suffix, *middle))
    return passthrough.restore(
        df,
        n=n,
        form=form,
        prefix_chars=F.when(form != PLAIN, prefix_end),
        middle_chars=F.when(form != PLAIN, middle_end - prefix_end),
        output=output.when(form == SPM, F.concat(*suffix, *prefix, *middle)).otherwise(
            text
        ),
    )


def restore_original_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from an ``output`` of :func:`fill_in_middle`."""

    def extract_between(opening: str, closing: str) -> Column:
        return F.substring_index(F.substring_index(output, closing, 1), opening, -1)

    prefix, suffix, middle = sentinels
    middle_text = F.substring_index(output, middle, -1)
    return (
        F.when(
            form == PSM,
            F.concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            form == SPM,
            F.concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(output)
    )


def _compute_split_points(
    texts: pa.Array,
    random_ints: np.ndarray,
    find_unit_ends: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return three rows: each text's unit count, and the code point offsets at which its prefix and middle end."""
    data = np.frombuffer(concat_texts(texts)[0], np.uint8)
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    is_unit_end = find_unit_ends(data[data & 0xC0 != 0x80])
    is_unit_end[ends[lengths > 0] - 1] = True

    boundaries = BoundarySet.of(is_unit_end)
    unit_offsets = boundaries.rank(starts)
    unit_counts = boundaries.rank(ends) - unit_offsets
    split_units = np.sort(random_ints % (unit_counts + 1), axis=0)
    split_points, (split_idx, text_idx) = np.zeros_like(split_units), np.nonzero(
        split_units
    )
    split_points[split_idx, text_idx] = (
        boundaries.select(unit_offsets[text_idx] + split_units[split_idx, text_idx] - 1)
        + 1
        - starts[text_idx]
    )
    return np.vstack([unit_counts, split_points])
