"""Document fingerprinting with one-permutation MinHash, using only native Spark expressions.

Each word shingle is hashed once. The high bits of the hash select a bin, and each bin keeps its
minimum hash (Li, Owen and Zhang, 2012). An empty bin probes the other bins in its own random
order and copies the first non-empty one (optimal densification; Shrivastava, 2017). Only the low
bits of each bin are stored, and similarity is corrected for random collisions (Li and König,
2010).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.corpus import WHITESPACE_PATTERN

_WORD_BITS = 32
_WORD_DIGITS = 8


@dataclass(frozen=True)
class OnePermutationMinHash:
    """Computes fingerprints of `bins * bits` bits from shingles of `shingle_words` words."""

    bins: int = 128
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self):
        if self.bins < _WORD_BITS or self.bins.bit_count() != 1:
            raise ValueError(f"bins must be a power of two, at least {_WORD_BITS}")
        if self.bits not in (1, 2, 4, 8, 16):
            raise ValueError("bits must be 1, 2, 4, 8 or 16")
        if self.shingle_words < 1:
            raise ValueError("shingle_words must be positive")

    def fingerprint(self, text: Column) -> Column:
        """Return the bit-packed fingerprint of `text` as a hex string.

        A text shorter than the shingle size is treated as a single shingle. All texts with no
        words, including null, therefore share one fingerprint that is dissimilar to any other.
        """
        words = F.array_remove(
            F.split(F.coalesce(text, F.lit("")), WHITESPACE_PATTERN), ""
        )
        hashes = F.sort_array(_evaluate_once(words, self._shingle_hashes))
        return _evaluate_once(
            _evaluate_once(_evaluate_once(hashes, self._bin_minima), self._densified),
            self._packed,
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts from their fingerprints."""
        low_bit_mask = sum(1 << offset for offset in range(0, _WORD_BITS, self.bits))

        def parse_word(fingerprint: Column, index: Column) -> Column:
            hex_digits = F.substring(
                fingerprint, index * _WORD_DIGITS + 1, _WORD_DIGITS
            )
            return F.conv(hex_digits, 16, 10).cast("long")

        def count_mismatched_bins(xor_word: Column) -> Column:
            folded = xor_word
            for shift in range(1, self.bits):
                folded = folded.bitwiseOR(F.shiftright(xor_word, shift))
            return F.bit_count(folded.bitwiseAND(low_bit_mask))

        def xor_fingerprints(pair: Column) -> Column:
            return F.transform(
                self._word_numbers(),
                lambda i: parse_word(pair[0], i).bitwiseXOR(parse_word(pair[1], i)),
            )

        n_mismatches = F.aggregate(
            _evaluate_once(F.array(left, right), xor_fingerprints),
            F.lit(0),
            lambda acc, xor_word: acc + count_mismatched_bins(xor_word),
        )
        expected_if_disjoint = self.bins * (1 - 2.0**-self.bits)
        return _evaluate_once(
            1 - n_mismatches / expected_if_disjoint,
            lambda x: F.when(x < 0, 0.0).otherwise(x),
        )

    def _shingle_hashes(self, words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return F.xxhash64(F.slice(words, start, self.shingle_words))

        n_shingles = F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), n_shingles), hash_shingle)

    def _bin(self, hash_value: Column) -> Column:
        """Return the bin id of a hash. Ids start at `-bins / 2` and follow signed hash order."""
        return F.shiftright(hash_value, 65 - self.bins.bit_length())

    def _bin_minima(self, sorted_hashes: Column) -> Column:
        def is_first_in_bin(hash_value: Column, index: Column) -> Column:
            return ~self._bin(hash_value).eqNullSafe(
                self._bin(F.get(sorted_hashes, index - 1))
            )

        return F.filter(sorted_hashes, is_first_in_bin)

    def _densified(self, min_hashes: Column) -> Column:
        """Fill each empty bin from the non-empty bin that minimises the hash of both bin ids."""

        def fill_empty_bins(non_empty_bins: Column) -> Column:
            def find_source_position(bin_id: Column) -> Column:
                probe_hashes = F.transform(
                    non_empty_bins, lambda other_id: F.xxhash64(bin_id, other_id)
                )
                return _evaluate_once(
                    probe_hashes,
                    lambda hashes: F.array_position(hashes, F.array_min(hashes)),
                )

            def get_bin_value(bin_id: Column) -> Column:
                position = F.array_position(non_empty_bins, bin_id)
                source_position = F.when(position > 0, position).otherwise(
                    find_source_position(bin_id)
                )
                return F.element_at(min_hashes, source_position.cast("int"))

            half_bins = F.lit(self.bins // 2).cast("long")
            return F.transform(F.sequence(-half_bins, half_bins - 1), get_bin_value)

        is_dense = F.size(min_hashes) == self.bins
        return F.when(is_dense, min_hashes).otherwise(
            _evaluate_once(F.transform(min_hashes, self._bin), fill_empty_bins)
        )

    def _word_numbers(self) -> Column:
        return F.sequence(F.lit(0), F.lit(self.bins * self.bits // _WORD_BITS - 1))

    def _packed(self, bin_values: Column) -> Column:
        bins_per_word = _WORD_BITS // self.bits

        def encode_word(index: Column) -> Column:
            bit_fields = [
                bin_values[index * bins_per_word + offset].bitwiseAND(
                    (1 << self.bits) - 1
                )
                for offset in range(bins_per_word)
            ]
            word = sum(
                F.shiftleft(field, i * self.bits) for i, field in enumerate(bit_fields)
            )
            return F.lpad(F.lower(F.hex(word)), _WORD_DIGITS, "0")

        return F.array_join(F.transform(self._word_numbers(), encode_word), "")


def with_fingerprints(
    documents: DataFrame,
    minhash: OnePermutationMinHash = OnePermutationMinHash(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add or overwrite `output_col` with the fingerprint of the full text in `text_col`.

    No other column is read, so null and duplicate ids pass through unchanged.
    """
    return documents.withColumn(output_col, minhash.fingerprint(F.col(text_col)))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]
