"""Sequence alignment using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def patience_align(
    text: Sequence[Hashable], template: Sequence[Hashable]
) -> list[Pair]:
    """Return (text index, template index) pairs of matching words, increasing in both indices.

    Words that occur exactly once in each sequence are candidate anchors, and their longest
    increasing subsequence is aligned. The process repeats on the gaps between anchors, where more
    words are unique. The common prefix and suffix of each gap are aligned first.
    """
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_range, template_range = gaps.pop()
        for edge, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while (
                text_range
                and template_range
                and text[text_range[edge]] == template[template_range[edge]]
            ):
                pairs.append((text_range[edge], template_range[edge]))
                text_range = text_range[rest]
                template_range = template_range[rest]
        if not text_range or not template_range:
            continue

        template_positions = _unique_word_positions(template, template_range)
        text_positions = _unique_word_positions(text, text_range).items()
        candidates = [
            (pos, template_positions[word])
            for word, pos in text_positions
            if word in template_positions
        ]
        if anchors := longest_increasing_subsequence(candidates):
            pairs += anchors
            boundaries = [
                (text_range.start - 1, template_range.start - 1),
                *anchors,
                (text_range.stop, template_range.stop),
            ]
            gaps += [
                (range(low[0] + 1, high[0]), range(low[1] + 1, high[1]))
                for low, high in zip(boundaries, boundaries[1:])
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    node = chains[-1] if chains else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], positions: range
) -> dict[Hashable, int]:
    counts = Counter(words[positions.start : positions.stop])
    return {words[pos]: pos for pos in positions if counts[words[pos]] == 1}
