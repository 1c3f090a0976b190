"""Dense feature extraction for the toxicity model, computed on batches of texts."""

import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricetide.llm.batches import TextSegments, split_on_whitespace

# Common English insults, profanity and threats. The learned lexicon adds corpus-specific terms.
OFFENSIVE_WORDS = (
    "asshole",
    "bastard",
    "bitch",
    "crap",
    "creep",
    "damn",
    "dick",
    "disgusting",
    "dumb",
    "fool",
    "freak",
    "fuck",
    "fucking",
    "hate",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "kill",
    "liar",
    "loser",
    "moron",
    "pathetic",
    "prick",
    "scum",
    "shit",
    "stupid",
    "suck",
    "ugly",
    "worthless",
)

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you",
    "your",
    "yours",
    "yourself",
    "yourselves",
    "you're",
    "u",
    "ur",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "euch",
    "tu",
    "toi",
    "vous",
    "votre",
    "tú",
    "usted",
    "ustedes",
    "vosotros",
)

# Prefix lengths of lexicon terms, in characters; 0 means the whole word.
TERM_LENGTHS = (0, 4, 5, 6, 7)

_EDGE_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»“”‘’…"
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", "*._-")
_REPEATED_LETTER_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)
_OBFUSCATION_PATTERN = (
    rf"\pL[013457@$!*._-]+\pL|^[15@$]\pL\pL|{_REPEATED_LETTER_PATTERN}"
)
_STRONG_WEIGHT = 0.5
_TOP_HITS = 3
_OFFENCE_FEATURE_PREFIXES = (
    "offence_",
    "learned_",
    "listed_",
    "second_person_proximity",
    "disguised_offence",
)


def normalise_tokens(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase tokens, strip surrounding punctuation and undo obfuscation such as ``1d1ooot``.

    Returns the normalised tokens and a boolean mask of those that were obfuscated.
    """
    trimmed = pc.utf8_trim(pc.utf8_lower(tokens), _EDGE_PUNCTUATION)
    is_obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATION_PATTERN)
    deobfuscated = [
        re.sub(r"(.)\1\1+", r"\1", word.translate(_LEETSPEAK_TABLE))
        for word in trimmed.filter(is_obfuscated).to_pylist()
    ]
    return pc.replace_with_mask(
        trimmed, is_obfuscated, pa.array(deobfuscated, trimmed.type)
    ), _to_numpy(is_obfuscated)


def extract_terms(words: pa.Array, length: int) -> pa.Array:
    return pc.utf8_slice_codeunits(words, 0, length) if length else words


def extract_features(texts: pa.Array, lexicon: pa.Table) -> dict[str, np.ndarray]:
    """Compute the features of each text from a lexicon of ``length``, ``term`` and ``weight``."""
    segments = split_on_whitespace(texts)
    tokens = segments.distinct
    words, is_obfuscated = normalise_tokens(tokens)
    word_count = np.maximum(np.diff(segments.bounds), 1)
    char_count = np.maximum(segments.totals(_to_numpy(pc.utf8_length(tokens))), 1)

    def word_rate(pattern: str) -> np.ndarray:
        return (
            segments.totals(_to_numpy(pc.match_substring_regex(tokens, pattern)))
            / word_count
        )

    def char_rate(pattern: str) -> np.ndarray:
        return (
            segments.totals(_to_numpy(pc.count_substring_regex(tokens, pattern)))
            / char_count
        )

    listed_weights = _to_numpy(pc.is_in(words, pa.array(OFFENSIVE_WORDS))).astype(float)
    is_second_person = _to_numpy(pc.is_in(words, pa.array(SECOND_PERSON_PRONOUNS)))
    learned_weights, *prefix_weights = (
        _lookup_weights(words, lexicon, length) for length in TERM_LENGTHS
    )
    offence_weights = np.max([listed_weights, learned_weights, *prefix_weights], axis=0)
    return {
        **_lexicon_features("offence", segments, offence_weights, word_count),
        **_lexicon_features("learned", segments, learned_weights, word_count),
        **_lexicon_features("listed", segments, listed_weights, word_count),
        "second_person_proximity": _second_person_proximity(
            segments, offence_weights, is_second_person
        ),
        "second_person": segments.totals(is_second_person) / word_count,
        "capitals": char_rate(r"\p{Lu}"),
        "shouting": word_rate(r"^\PL*\p{Lu}{3,}\PL*$"),
        "punctuation": char_rate(r"\pP"),
        "exclamations": word_rate("!"),
        "bursts": word_rate("[!?]{2}"),
        "disguised": segments.totals(is_obfuscated) / word_count,
        "disguised_offence": segments.totals(
            is_obfuscated & (offence_weights >= _STRONG_WEIGHT)
        )
        / word_count,
        "log_words": np.log(word_count),
    }


def offence_feature_indices(lexicon: pa.Table) -> list[int]:
    """Return the indices of the offensive-word features in the output of `extract_features`."""
    names = extract_features(pa.array([""]), lexicon)
    return [
        i for i, name in enumerate(names) if name.startswith(_OFFENCE_FEATURE_PREFIXES)
    ]


def _lookup_weights(words: pa.Array, lexicon: pa.Table, length: int) -> np.ndarray:
    entries = lexicon.filter(pc.equal(lexicon["length"], length))
    entry_indices = pc.index_in(
        extract_terms(words, length), entries["term"].combine_chunks()
    ).fill_null(-1)
    return np.append(entries["weight"].to_numpy(), 0.0)[entry_indices.to_numpy()]


def _find_lexicon_hits(
    segments: TextSegments, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the position, text index and weight of every word with a positive weight."""
    positions = np.flatnonzero((weights > 0)[segments.codes])
    return positions, segments.owners(positions), weights[segments.codes[positions]]


def _lexicon_features(
    prefix: str, segments: TextSegments, weights: np.ndarray, word_count: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute hit densities, strong hit count, top weights and 99th percentile weight per text."""
    _, text_indices, hit_weights = _find_lexicon_hits(segments, weights)
    strong_count = np.bincount(
        text_indices, hit_weights >= _STRONG_WEIGHT, len(word_count)
    )
    sorted_weights = hit_weights[np.lexsort((-hit_weights, text_indices))]
    ranks = np.arange(len(text_indices)) - np.searchsorted(text_indices, text_indices)
    top_weights = np.zeros((_TOP_HITS, len(word_count)))
    is_top_hit = ranks < _TOP_HITS
    top_weights[ranks[is_top_hit], text_indices[is_top_hit]] = sorted_weights[
        is_top_hit
    ]
    at_percentile = ranks == np.maximum(word_count // 100, 1)[text_indices]
    return {
        f"{prefix}_percentile": np.bincount(
            text_indices, sorted_weights * at_percentile, len(word_count)
        ),
        f"{prefix}_density": np.bincount(text_indices, hit_weights, len(word_count))
        / word_count,
        f"{prefix}_strong_density": strong_count / word_count,
        f"{prefix}_strong": strong_count,
        **{
            f"{prefix}_top_{rank}": weight for rank, weight in enumerate(top_weights, 1)
        },
    }


def _second_person_proximity(
    segments: TextSegments, offence_weights: np.ndarray, is_second_person: np.ndarray
) -> np.ndarray:
    """Return each text's maximum ratio of word weight to distance from a second-person pronoun."""
    positions, text_indices, hit_weights = _find_lexicon_hits(segments, offence_weights)
    pronoun_positions = np.concatenate(
        [[-1], np.flatnonzero(is_second_person[segments.codes]), [len(segments.codes)]]
    )
    next_indices = np.searchsorted(pronoun_positions, positions)
    proximity = np.zeros(len(segments.bounds) - 1)
    for nearest in (
        pronoun_positions[next_indices - 1],
        pronoun_positions[next_indices],
    ):
        inverse_distance = (segments.owners(nearest) == text_indices) / np.maximum(
            abs(nearest - positions), 1
        )
        np.maximum.at(proximity, text_indices, hit_weights * inverse_distance)
    return proximity


def _to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
