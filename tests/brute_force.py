"""Brute-force reference implementations in pure Python, used to verify the library's results."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

_UINT32_MASK = 0xFFFFFFFF


def parse_literal(literal):
    """Return the tokens of a list literal and whether it has an unterminated quote."""
    tokens, quote, item, escaped = [], None, "", False
    for char in literal or "":
        if quote is None:
            if char in "'\"":
                quote, item = char, ""
        elif char == quote and not escaped:
            quote = None
            if item:
                tokens.append(item.lower())
        else:
            item += char
            escaped = char == "\\" and not escaped
    return tokens, quote is not None


def parse_tokens(literal):
    return parse_literal(literal)[0]


def _rotate_left(word, bits):
    return (word << bits | word >> 32 - bits) & _UINT32_MASK


def hash_to_bucket(token, num_features):
    """Return the token's signed MurmurHash3 (x86, 32-bit, seed 42) modulo ``num_features``."""
    data, state = token.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        word = int.from_bytes(block, "little")
        state ^= (
            _rotate_left(word * 0xCC9E2D51 & _UINT32_MASK, 15) * 0x1B873593
            & _UINT32_MASK
        )
        if len(block) == 4:
            state = (_rotate_left(state, 13) * 5 + 0xE6546B64) & _UINT32_MASK
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & _UINT32_MASK
    state = (state ^ state >> 13) * 0xC2B2AE35 & _UINT32_MASK
    state ^= state >> 16
    return (state - 2**32 * (state >> 31)) % num_features


def vectorize_tokens(tokens, num_features):
    return Counter(hash_to_bucket(token, num_features) for token in tokens)


def seeded_hash(salt, key, seed=42):
    return int(hashlib.md5(f"{salt}:{seed}:{key}".encode()).hexdigest()[:8], 16)


def assign_split(key, train_fraction=0.8):
    return "train" if seeded_hash("split", key) / 2**32 < train_fraction else "test"


def get_label_order(recipes):
    """Return the distinct cuisines in (id, cuisine, tokens) rows, most frequent first."""
    counts = Counter(cuisine for _, cuisine, _ in recipes if cuisine is not None)
    return sorted(counts, key=lambda cuisine: (-counts[cuisine], cuisine))


def assign_dispositions(recipes):
    """Map each ID in (id, cuisine, tokens) rows to its split or exclusion reason."""
    dispositions = {}
    rows_by_tokens = defaultdict(list)
    for recipe_id, cuisine, tokens in recipes:
        if cuisine is None:
            dispositions[recipe_id] = "unlabelled"
        elif assign_split(recipe_id) == "test":
            dispositions[recipe_id] = "test"
        else:
            rows_by_tokens[tuple(sorted(tokens))].append((recipe_id, cuisine))
    for group in rows_by_tokens.values():
        has_conflict = len({cuisine for _, cuisine in group}) > 1
        min_id = min(group)[0]
        for recipe_id, _ in group:
            dispositions[recipe_id] = (
                "conflict"
                if has_conflict
                else "train" if recipe_id == min_id else "duplicate"
            )
    return dispositions


class NaiveBayes:
    """Textbook implementation of multinomial Naive Bayes on TF-IDF features."""

    def __init__(self, train, label_order, num_features, smoothing=2, weights=None):
        self.num_features = num_features
        self.smoothing = smoothing
        self.size = len(train)
        vectors = [
            (cuisine, vectorize_tokens(tokens, num_features))
            for _, cuisine, tokens in train
        ]
        self.doc_freq = Counter(bucket for _, vector in vectors for bucket in vector)
        self.mass = Counter()
        self.sums = Counter()
        self.totals = Counter()
        for cuisine, vector in vectors:
            weight = weights[cuisine] if weights else 1
            self.mass[cuisine] += weight
            for bucket, count in vector.items():
                self.sums[cuisine, bucket] += weight * count * self.idf(bucket)
                self.totals[cuisine] += weight * count * self.idf(bucket)
        self.trained = [cuisine for cuisine in label_order if self.mass[cuisine]]

    def idf(self, bucket):
        return math.log((self.size + 1) / (self.doc_freq[bucket] + 1))

    def log_prior(self, cuisine):
        denominator = sum(self.mass.values()) + len(self.trained) * self.smoothing
        return math.log((self.mass[cuisine] + self.smoothing) / denominator)

    def log_likelihood(self, cuisine, bucket):
        denominator = self.totals[cuisine] + self.num_features * self.smoothing
        return math.log((self.sums[cuisine, bucket] + self.smoothing) / denominator)

    def scores(self, tokens):
        vector = vectorize_tokens(tokens, self.num_features)
        return {
            cuisine: self.log_prior(cuisine)
            + sum(
                count * self.idf(bucket) * self.log_likelihood(cuisine, bucket)
                for bucket, count in vector.items()
            )
            for cuisine in self.trained
        }

    def predict(self, tokens):
        scores = self.scores(tokens)
        max_score = max(scores.values())
        return next(
            (cuisine, score)
            for cuisine, score in scores.items()
            if score >= max_score - 1e-9
        )


def weighted_f1(pairs):
    """Compute the support-weighted F1 score from (label, prediction) pairs."""
    support = Counter(label for label, _ in pairs)
    pred_counts = Counter(pred for _, pred in pairs)
    true_positives = Counter(label for label, pred in pairs if label == pred)
    return sum(
        n * 2 * true_positives[label] / (n + pred_counts[label])
        for label, n in support.items()
    ) / len(pairs)
