"""A cuckoo filter (Fan et al., 2014) and the digest index shard built on it."""

import random
from array import array

SLOTS_PER_BUCKET = 4
MIN_BUCKETS = 256

_MAX_KICKS = 200
_EMPTY_SLOT = 0


class CuckooFilter:
    """An approximate set of SHA-256 digests, with no false negatives and a false positive rate of about 1 in 8,000.

    Each digest is stored as a 16-bit fingerprint in one of two buckets. Either bucket can be derived from the other
    and the fingerprint.
    """

    def __init__(self, slots: bytes):
        self.slots = array("H", slots)
        self.buckets = len(self.slots) // SLOTS_PER_BUCKET

    @classmethod
    def empty(cls, num_buckets: int = MIN_BUCKETS) -> "CuckooFilter":
        """Create an empty filter. ``num_buckets`` must be a power of two."""
        return cls(bytes(2 * SLOTS_PER_BUCKET * num_buckets))

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, bucket = self._locate(digest)
        return self._find(fingerprint, fingerprint, bucket) is not None

    def add(self, digest: bytes) -> bool:
        """Add a digest, relocating other fingerprints if needed.

        Returns False on overflow, in which case a fingerprint has been lost and the filter must be rebuilt.
        """
        fingerprint, bucket = self._locate(digest)
        rng = None
        for _ in range(_MAX_KICKS):
            if (slot := self._find(_EMPTY_SLOT, fingerprint, bucket)) is not None:
                self.slots[slot] = fingerprint
                return True
            rng = rng or random.Random(fingerprint)
            slot = bucket * SLOTS_PER_BUCKET + rng.randrange(SLOTS_PER_BUCKET)
            fingerprint, self.slots[slot] = self.slots[slot], fingerprint
            bucket = self._other_bucket(fingerprint, bucket)
        return False

    def remove(self, digest: bytes) -> None:
        """Remove a digest, which must be a member."""
        fingerprint, bucket = self._locate(digest)
        self.slots[self._find(fingerprint, fingerprint, bucket)] = _EMPTY_SLOT

    def _locate(self, digest: bytes) -> tuple[int, int]:
        return (
            int.from_bytes(digest[:2]) or 1,
            int.from_bytes(digest[2:10]) % self.buckets,
        )

    def _other_bucket(self, fingerprint: int, bucket: int) -> int:
        return bucket ^ (fingerprint * 0x9E3779B97F4A7C15 >> 32) % self.buckets

    def _find(self, value: int, fingerprint: int, bucket: int) -> int | None:
        """Return the index of a slot holding ``value`` in either of the fingerprint's buckets, or None."""
        for candidate in (bucket, self._other_bucket(fingerprint, bucket)):
            start = candidate * SLOTS_PER_BUCKET
            if value in self.slots[start : start + SLOTS_PER_BUCKET]:
                return self.slots.index(value, start)
        return None


class DigestShard:
    """A cuckoo filter of live digests, backed by an exact reference count per digest in ``copies``.

    The exact keys make deletion safe, since only a member's fingerprint may be removed, and allow the filter to be
    resized on overflow.
    """

    def __init__(self, members: CuckooFilter, copies: dict[bytes, int]):
        self.members = members
        self.copies = copies

    def insert(self, digest: bytes, count: int = 1) -> bool:
        """Add ``count`` copies of a digest. Return True if any of them hit the filter and so may be a duplicate."""
        is_hit = digest in self.members
        if is_hit and digest in self.copies:
            self.copies[digest] += count
        else:
            self.copies[digest] = count
            inserted = self.members.add(digest)
            while not inserted:
                self.members = CuckooFilter.empty(2 * self.members.buckets)
                inserted = all(map(self.members.add, self.copies))
        return is_hit or count > 1

    def delete(self, digest: bytes, count: int = 1) -> None:
        """Decrement a digest's reference count, removing it from the filter at zero. Unknown digests are ignored."""
        if self.copies.get(digest, 0) > count:
            self.copies[digest] -= count
        elif self.copies.pop(digest, None):
            self.members.remove(digest)
