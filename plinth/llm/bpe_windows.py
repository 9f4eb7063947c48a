"""BPE-encode long words in short windows, with exactly the same result as encoding them whole.

Merging one pair per step is quadratic in word length. However, a token sequence is the encoding of
its bytes if and only if every adjacent pair is the encoding of that pair's bytes (Berglund and
van der Merwe, "Formalizing BPE Tokenization", 2023). Windows can therefore be encoded
independently, and only the few tokens around each window boundary need to be re-encoded.
"""

from collections.abc import Callable, Iterable
from itertools import pairwise

Tokens = list[bytes]

WINDOW_BYTES = 128

# Nearly all boundaries stabilize within this many tokens of context on either side.
_USUAL_REACHES = (1, 2, 4)


def encode_in_windows(
    words: list[bytes],
    encode_batch: Callable[[list[bytes]], list[Tokens]],
    window_size: int = WINDOW_BYTES,
) -> list[Tokens]:
    """Return each word's tokens, delegating all merges to ``encode_batch`` in a few large calls."""
    cache: dict[bytes, Tokens] = {}

    def encode_cached(chunks: Iterable[bytes]) -> list[Tokens]:
        chunks = list(chunks)
        if missing := list({chunk for chunk in chunks if chunk not in cache}):
            cache.update(zip(missing, encode_batch(missing), strict=True))
        return [cache[chunk] for chunk in chunks]

    def get_boundary_bytes(left: Tokens, right: Tokens, radius: int) -> bytes:
        return b"".join(left[-radius:] + right[:radius])

    def append_window(left: Tokens, right: Tokens) -> None:
        """Append ``right`` to ``left`` in place, re-encoding the tokens around the boundary.

        The context radius doubles until re-encoding leaves the outermost tokens unchanged.
        """
        radius = 1
        while True:
            (merged,) = encode_cached([get_boundary_bytes(left, right, radius)])
            is_left_stable = radius >= len(left) or merged[0] == left[-radius]
            if is_left_stable and (
                radius >= len(right) or merged[-1] == right[radius - 1]
            ):
                left[-radius:] = merged + right[radius:]
                return
            radius *= 2

    word_windows = [
        [word[i : i + window_size] for i in range(0, len(word), window_size)]
        for word in words
    ]
    encode_cached(window for windows in word_windows for window in windows)
    pairs = [
        pair for windows in word_windows for pair in pairwise(encode_cached(windows))
    ]
    encode_cached(
        get_boundary_bytes(*pair, radius) for pair in pairs for radius in _USUAL_REACHES
    )

    results = []
    for first, *rest in map(encode_cached, word_windows):
        results.append(list(first))
        for window_tokens in rest:
            append_window(results[-1], window_tokens)
    return results
