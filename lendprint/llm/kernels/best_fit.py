"""Online bounded-space best-fit bin packing (Csirik and Johnson, 2001)."""


class BestFitPacker:
    """Assigns each item to the open bin with the tightest fit, keeping at most ``max_open`` bins open.

    Bit f of a bitmask is set if any open bin has f units of free space. The best fit is the lowest set bit at or above
    the item's size, and the fullest bin is the lowest set bit overall. The fullest bin is closed when opening a new bin
    would exceed the limit.
    """

    def __init__(self, capacity: int, max_open: int):
        self._capacity = capacity
        self._max_open = max_open
        self._bins_by_room: dict[int, list[int]] = {}
        self._rooms = self._n_open = self._n_bins = 0

    def place(self, size: int) -> tuple[int, int]:
        """Place an item and return its bin id and offset within the bin. Ties go to the most recently used bin."""
        if not 1 <= size <= self._capacity:
            raise ValueError(
                f"A piece must have 1 to {self._capacity} tokens, not {size}"
            )
        if fit_mask := self._rooms >> size:
            free_space = size + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if size < self._capacity and self._n_open == self._max_open:
                self._take(_lowest_set_bit(self._rooms))
            bin_id, free_space = self._n_bins, self._capacity
            self._n_bins += 1
        if free_space > size:
            self._bins_by_room.setdefault(free_space - size, []).append(bin_id)
            self._rooms |= 1 << free_space - size
            self._n_open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_room[free_space]
        if len(bins) == 1:
            self._rooms ^= 1 << free_space
        self._n_open -= 1
        return bins.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
