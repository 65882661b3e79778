"""Task-side BPE encoder that encodes a batch of words in a single trie traversal.

Removing the last token from a word's encoding leaves the encoding of the remaining prefix. Storing just the last
token of each prefix therefore describes the encodings of all words in the trie, and shared prefixes are computed
only once. Of the tokens that are suffixes of a prefix, the last token is the only one that the merge rules keep
separate from the last token of the preceding bytes.

See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

BYTE_TOKENS = 256

# Sentinel for the last token of the empty prefix.
_NO_TOKEN = -1
# The caches are cleared once they exceed this many entries.
_MAX_CACHE_SIZE = 1 << 20


class _LazyCache(dict):
    """A dict that computes and caches missing values on first access."""

    __slots__ = ("work_out", "candidates")

    def __init__(self, compute: Callable, candidates: Sequence = ()):
        self.work_out = compute
        self.candidates = candidates

    def __missing__(self, key):
        value = self[key] = self.work_out(key)
        return value


class TrieEncoder:
    """Encodes words as token ranks: 0 to 255 are the bytes, and `256 + i` is the result of `merges[i]`."""

    def __init__(self, merges: Sequence[tuple[int, int]]):
        self._merges = merges
        self._merged = {pair: rank for rank, pair in enumerate(merges, BYTE_TOKENS)}
        token_bytes = [bytes([byte]) for byte in range(BYTE_TOKENS)]
        reachable = [True] * BYTE_TOKENS
        for rank, (left, right) in enumerate(merges, BYTE_TOKENS):
            token_bytes.append(token_bytes[left] + token_bytes[right])
            reachable.append(
                reachable[left]
                and reachable[right]
                and self._apart_until(left, right, rank)
            )
        self._lengths = list(map(len, token_bytes))
        self._tokens = {
            token: rank for rank, token in enumerate(token_bytes) if reachable[rank]
        }
        self._beginnings = {
            token[:stop] for token in self._tokens for stop in range(1, len(token) + 1)
        }
        self._forget()

    def encode(self, words: Iterable[bytes]) -> dict[bytes, list[int]]:
        """Map each word to its token ranks in one depth-first traversal of the trie of `words`."""
        if self._answered > _MAX_CACHE_SIZE:
            self._forget()
        encodings = {}
        # For each node on the current path: its state, which lists the tokens ending there, and its last token.
        states = [self._tails[b""]]
        last_tokens = [_NO_TOKEN]
        for depth, word in iter_trie_branches(words):
            del states[depth + 1 :], last_tokens[depth + 1 :]
            state = states[depth]
            for byte in word[depth:]:
                state = state[byte]
                for token, start, may_follow in state.candidates:
                    if may_follow[last_tokens[start]]:
                        last_tokens.append(token)
                        break
                states.append(state)
            encodings[word] = self._read_back(last_tokens)
        return encodings

    def _read_back(self, last_tokens: list[int]) -> list[int]:
        tokens, end = [], len(last_tokens) - 1
        while end:
            tokens.append(token := last_tokens[end])
            end -= self._lengths[token]
        return tokens[::-1]

    def _forget(self) -> None:
        self._answered = 0
        self._tails = _LazyCache(self._tail)
        self._may_follow = _LazyCache(
            lambda right: _LazyCache(partial(self._stay_apart, right=right))
        )

    def _tail(self, suffix: bytes) -> _LazyCache:
        """Build the automaton state for `suffix`, the longest suffix of the input that is also a token prefix.

        The state maps each next byte to the next state. Its candidates are the tokens that end here, longest first,
        each with its start offset from the end and a lookup table of the tokens that it may follow.
        """
        matches = [
            self._tokens[suffix[start:]]
            for start in range(len(suffix))
            if suffix[start:] in self._tokens
        ]
        candidates = [
            (token, -self._lengths[token], self._may_follow[token]) for token in matches
        ]
        return _LazyCache(partial(self._tail_after, suffix), candidates)

    def _tail_after(self, suffix: bytes, byte: int) -> _LazyCache:
        self._answered += 1
        suffix += bytes([byte])
        while suffix not in self._beginnings:
            suffix = suffix[1:]
        return self._tails[suffix]

    def _stay_apart(self, left: int, right: int) -> bool:
        self._answered += 1
        return left == _NO_TOKEN or self._apart_until(left, right, len(self._lengths))

    def _apart_until(self, left: int, right: int, rank: int) -> bool:
        """Return True if no merge ranked before `rank` crosses the boundary between two tokens.

        Undoes the tokens' merges in reverse order. Each pair that was adjacent at the boundary must rank after
        the merge that consumed one of its tokens. Ties go to the leftmost pair.
        """
        while self._merged.get((left, right), rank) >= rank:
            if left < BYTE_TOKENS and right < BYTE_TOKENS:
                return True
            if left > right:
                rank = left
                left = self._merges[left - BYTE_TOKENS][1]
            else:
                rank = right + 1
                right = self._merges[right - BYTE_TOKENS][0]
        return False


def iter_trie_branches(words: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Traverse the trie of `words` depth-first, yielding `(branch depth, word)` for each word.

    In sorted order, each word branches off the previous one at the end of their longest common prefix, and its
    remaining bytes are the new nodes.
    """
    previous = b""
    for word in sorted(words):
        length = min(len(previous), len(word))
        diff_bits = int.from_bytes(previous[:length]) ^ int.from_bytes(word[:length])
        yield length - (diff_bits.bit_length() + 7) // 8, word
        previous = word
