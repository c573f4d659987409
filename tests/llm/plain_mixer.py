"""Dictionary-based, bit-by-bit reference for testing the vectorised context mixer."""

import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np


def byte_windows(text: str) -> list[bytes]:
    data = b"\n" * 5 + b" ".join(text.encode().lower().split()) + b"\n"
    return [data[start : start + 6] for start in range(len(data) - 5)]


def bit_prefixes(byte: int) -> list[int]:
    """Return the byte's eight bit prefixes, each with a leading sentinel 1 bit."""
    return [(byte | 256) >> shift for shift in range(7, -1, -1)]


class ReferenceMixer:
    """Context mixer that reuses only the learned parameters and recounts the training contexts."""

    def __init__(self, texts: list[str], parameters: np.ndarray) -> None:
        self.weights, self.knots = np.split(parameters.astype(float), [6 * 56])
        self.next_bytes = defaultdict(Counter)
        window_counts = Counter(
            window for text in texts for window in byte_windows(text)
        )
        for window, count in window_counts.items():
            for order in range(6):
                self.next_bytes[window[5 - order : 5]][window[5]] += count
        self.prefix_counts, self.corpus_odds = cache(self.prefix_counts), cache(
            self.corpus_odds
        )

    def prefix_counts(self, context: bytes) -> Counter:
        counts = Counter()
        for byte, count in self.next_bytes[context].items():
            counts.update(dict.fromkeys(bit_prefixes(byte), count))
        return counts

    def corpus_odds(self, window: bytes) -> list[float]:
        """Return the log-odds of each observed bit in the last byte, quantised to 1/1024."""
        logits = []
        contexts = [self.prefix_counts(window[5 - order : 5]) for order in range(6)]
        for prefix in bit_prefixes(window[5]):
            bit_counts = [
                (counts[prefix & ~1], counts[prefix | 1]) for counts in contexts
            ]
            inputs = [
                math.log((ones + 0.2) / (zeros + 0.2)) for zeros, ones in bit_counts
            ]
            totals = [sum(pair) for pair in bit_counts if any(pair)]
            gate = 8 * len(totals) + min(
                round(math.log(totals[-1] if totals else 1)), 7
            )
            mixed = min(max(self.weights[gate::56] @ inputs, -16), 16)
            knots = self.knots[18 * (prefix >> 1) :][:18]
            refined = mixed + np.interp(mixed, range(-16, 20, 2), knots)
            logits.append(round(1024 * (refined if prefix & 1 else -refined)) / 1024)
        return logits

    def code_length(self, text: str) -> tuple[int, float]:
        """Return the byte count and code length in bits, adapting online to the text's history."""
        windows = byte_windows(text)
        bits = 0.0
        history = defaultdict(list)
        gradients = Counter()
        weights = defaultdict(lambda: np.array([1.0, 1, 0]))
        curvature = defaultdict(lambda: 32.0)
        for position, window in enumerate(windows):
            if position % 512 == 0:
                for gate, gradient in gradients.items():
                    weights[gate] = np.clip(
                        weights[gate] + gradient / curvature[gate], 0, 8
                    )
                gradients.clear()
            recent = history[window[:5]][-3:]
            history[window[:5]].append(window[5])
            matches = bit_prefixes(recent[-1]) if recent else [0] * 8
            for actual, match, logit in zip(
                bit_prefixes(window[5]), matches, self.corpus_odds(window)
            ):
                sign = 1 if match == actual else -1
                if match >> 1 == actual >> 1 and sign * logit < 4:
                    gate = len(recent), recent.count(recent[-1])
                    prob = 1 / (1 + math.exp(-sign * logit))
                    history_logit = sign * math.log(
                        (gate[1] + 16 * prob) / (16 - 16 * prob)
                    )
                    inputs = np.array([logit, history_logit - logit, sign])
                    logit = min(max(weights[gate] @ inputs, -32), 32)
                    gradients[gate] += inputs / (1 + math.exp(logit))
                    curvature[gate] += (inputs / (1 + math.exp(logit))) ** 2
                bits += math.log2(1 + math.exp(-logit))
        return len(windows), bits
