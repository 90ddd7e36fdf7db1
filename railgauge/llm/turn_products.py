"""Rolling hashes of turn sequences that can be concatenated and split without rehashing the turns.

The *product* of a sequence consists of its turn count, its size in bytes and, for each of several hash lanes, the
polynomial ``h(t0) + h(t1) * B + h(t2) * B**2 + ...`` modulo a prime (Karp and Rabin 1987). Products form a monoid
under concatenation, and each has an inverse that removes it as a prefix from a longer product.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, struct

from railgauge.llm.arrays import (
    ODD_MULTIPLIER,
    mix64,
    pack_binary,
    make_struct_array,
    unpack_binary,
)

PRODUCT_SCHEMA = "struct<turns:long,bytes:long,hash:binary>"


class ProductBatch(NamedTuple):
    """A columnar batch of products, with one row of ``hashes`` per product."""

    turns: np.ndarray
    bytes: np.ndarray
    hashes: np.ndarray

    def to_arrow(self) -> pa.StructArray:
        hashes = pack_binary(
            np.arange(len(self.turns) + 1), self.hashes.astype(np.uint32)
        )
        return make_struct_array(turns=self.turns, bytes=self.bytes, hash=hashes)


@dataclass(frozen=True)
class Monoid:
    """Modular arithmetic on products. Hashes are 128 bits by default; ``prime`` must fit in 32 bits."""

    lanes: int = 4
    prime: int = 2**32 - 5

    def wider(self) -> "Monoid":
        return Monoid(2 * self.lanes)

    def read(self, column: pa.StructArray) -> ProductBatch:
        turns, sizes, hashes = column.flatten()
        lane_hashes = (
            unpack_binary(hashes, np.uint32)[1]
            .astype(np.uint64)
            .reshape(-1, self.lanes)
        )
        return ProductBatch(turns.to_numpy(), sizes.to_numpy(), lane_hashes)

    def _seeds(self) -> np.ndarray:
        return mix64(np.arange(1, self.lanes + 1, dtype=np.uint64) * ODD_MULTIPLIER)

    def _shifted(self, hashes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Compute ``hashes * B**turns`` by repeated squaring. Negative exponents use Fermat's little theorem."""
        exponents, inverse_indices = np.unique(
            turns % (self.prime - 1), return_inverse=True
        )
        powers = np.ones((len(exponents), self.lanes), np.uint64)
        base = self._seeds() % (self.prime - 3) + 2
        while exponents.any():
            powers = np.where(
                (exponents & 1)[:, None], powers * base % self.prime, powers
            )
            exponents = exponents >> 1
            base = base * base % self.prime
        return hashes * powers[inverse_indices] % self.prime

    def of_turns(self, digests: pa.Array, sizes: np.ndarray) -> ProductBatch:
        """Build single-turn products from the turns' 16-byte digests."""
        digest_halves = unpack_binary(digests, np.uint64)[1].reshape(-1, 2)
        hashes = (
            mix64(mix64(digest_halves[:, :1] + self._seeds()) + digest_halves[:, 1:])
            % self.prime
        )
        return ProductBatch(
            np.ones(len(sizes), np.int64), sizes.astype(np.int64), hashes
        )

    def concatenate(self, first: ProductBatch, second: ProductBatch) -> ProductBatch:
        hashes = (first.hashes + self._shifted(second.hashes, first.turns)) % self.prime
        return ProductBatch(
            first.turns + second.turns, first.bytes + second.bytes, hashes
        )

    def invert(self, products: ProductBatch) -> ProductBatch:
        return ProductBatch(
            -products.turns,
            -products.bytes,
            self._shifted(self.prime - products.hashes, -products.turns),
        )

    def running(
        self, products: ProductBatch, is_segment_start: np.ndarray
    ) -> ProductBatch:
        """Return the cumulative concatenation of the products, restarting at each segment (a segmented scan)."""
        turns, sizes = (np.append(0, np.cumsum(values)) for values in products[:2])
        terms = np.vstack(
            (
                np.zeros((1, self.lanes), np.uint64),
                self._shifted(products.hashes, turns[:-1]),
            )
        )
        prefixes = ProductBatch(turns, sizes, np.cumsum(terms, axis=0) % self.prime)
        segment_starts = np.maximum.accumulate(
            np.arange(len(is_segment_start)) * is_segment_start
        )
        start_prefixes, end_prefixes = (
            ProductBatch(*(values[rows] for values in prefixes))
            for rows in (segment_starts, slice(1, None))
        )
        return self.concatenate(self.invert(start_prefixes), end_prefixes)

    def empty(self) -> Column:
        """Return the identity element, the product of an empty sequence."""
        return struct(lit(0), lit(0), lit(bytes(4 * self.lanes))).cast(PRODUCT_SCHEMA)

    def joined(
        self, first: Column | str, second: Column | str, invert_second: bool = False
    ) -> Column:
        """Apply :meth:`concatenate` to two product columns, optionally inverting the second."""

        @arrow_udf(PRODUCT_SCHEMA)
        def concatenate_products(left: pa.Array, right: pa.Array) -> pa.Array:
            suffix = (
                self.invert(self.read(right)) if invert_second else self.read(right)
            )
            return self.concatenate(self.read(left), suffix).to_arrow()

        return concatenate_products(first, second)
