"""Finding and hashing the words of many texts at once, with NumPy, inside tasks.

Texts are handled as UTF-8 bytes. Every separator is ASCII, so no word boundary falls inside a character.
"""

import string
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

import churnforge

# Task code travels with the tasks, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(churnforge)

# For each byte value, whether it is part of a word.
NOT_SPACE = bytes(chr(value) not in string.whitespace for value in range(256))
ALPHANUMERIC = bytes(value > 127 or chr(value).isalnum() for value in range(256))
# A translation after which `split` finds the alphanumeric words.
PUNCTUATION_TO_SPACE = bytes(
    value if in_word else ord(" ") for value, in_word in enumerate(ALPHANUMERIC)
)

_SLICE_BYTES = 1 << 20
_SLICE_TEXTS = 2048
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def text_slices(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Cut a column into runs of whole texts of about a megabyte, which bounds a task's working memory.

    Yields the rows of each run and their texts; null counts as empty.
    """
    first, size, run = 0, 0, []
    for value in texts.cast(pa.large_binary()):
        run.append(value.as_py() or b"")
        size += len(run[-1])
        if (
            size >= _SLICE_BYTES
            or len(run) == _SLICE_TEXTS
            or first + len(run) == len(texts)
        ):
            yield slice(first, first + len(run)), run
            first, size, run = first + len(run), 0, []


def text_udf(
    function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Make a column function of `function(texts, *other_columns)`, which is called for each of `text_slices`."""

    def apply(texts, *others):
        parts = [
            function(run, *(other[rows] for other in others))
            for rows, run in text_slices(texts)
        ]
        return pa.concat_arrays(parts)

    # Marked so that the optimizer does not evaluate it once for a filter and again for the result.
    return F.arrow_udf(apply, result_type).asNondeterministic()


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, by the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash pairs of hashes; their order matters."""
    return mix64(first * _GOLDEN_GAMMA + second)


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Fold every `width` consecutive values into one, from overlapping halves, in log2(width) steps."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes laid end to end, each element's group and its place in the group."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - (np.cumsum(counts) - counts)[group]


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where each run of rows that are equal in all columns begins, followed by the number of rows."""
    begins = np.ones(len(columns[0]) + 1, bool)
    begins[1:-1] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(begins)


def merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open ranges, as ascending ranges that neither overlap nor touch."""
    starts, stops = np.sort(starts), np.sort(stops)
    apart = np.ones(len(starts) + 1, bool)
    apart[1:-1] = starts[1:] > stops[:-1]
    return starts[apart[:-1]], stops[apart[1:]]


def list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """An Arrow column of lists of these lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), values
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class TokenizedTexts:
    """The words of several texts, numbered through from 0.

    Word `i` is `data[starts[i]:ends[i]]` and lies in text `owner[i]`. Text `t` begins at byte `offsets[t]`
    and has `counts[t]` words, from word `first[t]`. `lower` folds A to Z only.
    """

    def __init__(
        self, texts: Sequence[bytes], alphabet: bytes = NOT_SPACE, lower: bool = False
    ):
        # The padding lets eight bytes be read at any word.
        self.original = b"\n".join([b"", *texts, b" " * 8])
        self.data = self.original.lower() if lower else self.original
        self.offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        inside = np.frombuffer(self.data.translate(alphabet), bool)
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all the bytes of each word."""
        eight_bytes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            eight_bytes[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long = np.flatnonzero(lengths > 8)
        group, place = expand_group_indices((lengths[long] - 1) // 8)
        word, skip = long[group], 8 * (place + 1)
        rest = (
            eight_bytes[self.starts[word] + skip]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word] - skip, 8)]
        )
        np.add.at(hashes, word, chain(skip.astype(np.uint64), rest))
        return chain(hashes, lengths.astype(np.uint64))

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the hash of every `width` consecutive words of one text."""
        first_words = np.flatnonzero(
            np.arange(width, len(hashes) + width) <= self.first[1:][self.owner]
        )
        return first_words, sliding_reduce(hashes, width, chain)[first_words]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """As `windows`, followed by the whole of each text that has fewer words, but not none."""
        hashes = self.hashes()
        parts = [self.windows(hashes, width)]
        for count in np.unique(self.counts[(self.counts > 0) & (self.counts < width)]):
            first_words = self.first[:-1][self.counts == count]
            side_by_side = hashes[first_words + np.arange(count)[:, None]]
            parts.append((first_words, sliding_reduce(side_by_side, count, chain)[0]))
        first_words, values = zip(*parts)
        return np.concatenate(first_words), np.concatenate(values)

    def ranges(self, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the width of all spans, given for each text as a list of `start, stop` or as null."""
        owner, _ = expand_group_indices(spans.value_lengths().fill_null(0).to_numpy())
        start, stop = (field.to_numpy() for field in spans.flatten().flatten())
        return self.first[owner] + start, stop - start

    def cover(
        self, first_words: np.ndarray, widths: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The first and last word of each longest stretch of one text that these windows cover."""
        # Leaving a gap between texts keeps their stretches from merging.
        gapped = np.arange(len(self.owner)) + self.owner
        starts, stops = merge_ranges(gapped[first_words], gapped[first_words] + widths)
        return np.searchsorted(gapped, starts), np.searchsorted(gapped, stops - 1)

    def covered_counts(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> np.ndarray:
        """How many words of each text lie in the stretches of a `cover`."""
        return np.bincount(
            self.owner[first_words], last_words - first_words + 1, len(self.counts)
        ).astype(np.int64)

    def spans(self, first_words: np.ndarray, last_words: np.ndarray) -> pa.Array:
        """The stretches of a `cover` for each text, as word numbers `start` and `stop` (exclusive) in that text."""
        owner = self.owner[first_words]
        start = first_words - self.first[owner]
        stop = last_words + 1 - self.first[owner]
        spans = struct_array(start=start.astype(np.int32), stop=stop.astype(np.int32))
        return list_array(np.bincount(owner, minlength=len(self.counts)), spans)

    def without(self, first_words: np.ndarray, last_words: np.ndarray) -> pa.Array:
        """Each text with the stretches of a `cover` cut out and all else as it was; null for a text without any."""
        remainders = [None] * len(self.counts)
        bounds = run_bounds(self.owner[first_words]).tolist()
        cut_from = self.starts[first_words].tolist()
        cut_to = self.ends[last_words].tolist()
        for low, high in zip(bounds, bounds[1:]):
            text = self.owner[first_words[low]]
            kept = zip(
                [self.offsets[text], *cut_to[low:high]],
                [*cut_from[low:high], self.offsets[text + 1] - 1],
            )
            remainders[text] = b"".join(
                self.original[start:stop] for start, stop in kept
            )
        return pa.array(remainders, pa.binary())
