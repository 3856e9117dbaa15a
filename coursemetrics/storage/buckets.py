"""Hash buckets that can be split individually, so that a table can grow without a full rewrite.

See Fagin et al. (1979), "Extendible hashing". A bucket holds the hashes that share a remainder for its modulus.
Splitting a bucket doubles that modulus. Bucket ids are ordered by modulus, then by remainder.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class BucketLayout(NamedTuple):
    """The initial bucket count (``first``) and the ids of all buckets that have since been ``split``."""

    first: int
    split: Sequence[int] = ()

    def numbers(self) -> list[int]:
        """Return the sorted ids of the current buckets."""
        all_ids = {
            *range(self.first),
            *(
                child_id
                for parent_id in self.split
                for child_id in self._halves(parent_id)
            ),
        }
        return sorted(all_ids.difference(self.split))

    def of(self, columns: Sequence[str]) -> Column:
        """Return an expression for a row's bucket id, based on the hash of ``columns``."""
        hash_expr = f"xxhash64({', '.join(f'`{name}`' for name in columns)})"
        cases, modulus = [], self.first
        while True:
            bucket_expr = f"pmod({hash_expr}, {modulus}) + {modulus - self.first}"
            split_ids = ", ".join(
                str(bucket_id)
                for bucket_id in self.split
                if self._modulus(bucket_id) == modulus
            )
            if not split_ids:
                return F.expr(f"coalesce({', '.join([*cases, bucket_expr])})")
            cases.append(f"if({bucket_expr} IN ({split_ids}), NULL, {bucket_expr})")
            modulus *= 2

    def divided(self, bucket_id: int, num_parts: int) -> BucketLayout:
        """Return a new layout with the bucket split into ``num_parts``, rounded down to a power of two."""
        split_ids, leaf_ids = list(self.split), [bucket_id]
        for _ in range(num_parts.bit_length() - 1):
            split_ids += leaf_ids
            leaf_ids = [
                child_id
                for parent_id in leaf_ids
                for child_id in self._halves(parent_id)
            ]
        return BucketLayout(self.first, split_ids)

    def _modulus(self, bucket_id: int) -> int:
        return self.first << (bucket_id // self.first + 1).bit_length() - 1

    def _halves(self, bucket_id: int) -> tuple[int, int]:
        return bucket_id + self._modulus(bucket_id), bucket_id + 2 * self._modulus(
            bucket_id
        )
