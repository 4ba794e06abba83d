"""Tokenization for the PII model. Each token is encoded as a *symbol*: ``256 * cue ID + shape``.

Characters are classified by Unicode category. A token is an alphanumeric run, a run of a caseless script, or a single
punctuation mark or newline. A mark's shape is the code of its ASCII equivalent, so a curly quote is treated as a
straight quote, just as a non-breaking space is treated as whitespace.
"""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotcast.llm.blocks import flatten_bytes, compute_prefix_sums

# Words that precede, follow or form part of PII, grouped by role.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof professor dear herr frau monsieur madame mme señor señora".split(),
    "naming": "name named signed regards sincerely author patient attn contact".split(),
    "phone": "phone tel telephone mobile cell call fax telefon téléphone teléfono".split(),
    "birth": "born birth birthday dob geboren nacimiento naissance".split(),
    "identity": "ssn passport taxpayer".split(),
    "password": "password passwd pwd passphrase passwort".split(),
    "secret": "token secret key bearer".split(),
    "says": "wrote writes said says asked replied signs".split(),
    "given": """
        james john robert michael david william thomas daniel peter paul mary sarah jennifer emily emma laura susan
        hans klaus stefan katrin ursula pierre jacques sophie camille carlos juan miguel maria carmen mohammed priya
    """.split(),
    "street": "street avenue road lane boulevard drive square way court st ave rd".split(),
    "month": "january february march april may june july august september october november december".split(),
    "at": ["at"],
    "dot": ["dot"],
}
CUE_IDS = {role: cue_id for cue_id, role in enumerate(CUE_WORDS, 1)}
LAST_PREFIX_CUE_ID = CUE_IDS["secret"]

LOWER, CAPITALISED, CAPITALS, INITIAL, NUMBER, CODE, LONG_CODE = range(128, 135)
LINE_FEED = ord("\n")

BLANK, MARK, SCRIPT, LETTER, DIGIT = range(5)

# ASCII equivalents that NFKC normalization doesn't provide, keyed by character or Unicode category.
_PUNCTUATION_TO_ASCII = {
    "。": ".",
    "、": ",",
    "‘": "'",
    "’": "'",
    "Pi": '"',
    "Pf": '"',
    "Pd": "-",
    "Ps": "(",
    "Pe": ")",
}


def _class_of(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LMN":
        return (
            DIGIT
            if character in "0123456789"
            else SCRIPT if category == "Lo" else LETTER
        )
    return MARK if category[0] in "PS" or character == "\n" else BLANK


_ASCII_CLASSES = bytes(_class_of(chr(code)) for code in range(128)).ljust(256)


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Map each byte of UTF-8 text to the class of the character it belongs to."""
    classes = np.frombuffer(bytearray(data).translate(_ASCII_CLASSES), np.uint8)
    non_ascii = np.flatnonzero(data > 127)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    unique_code_points, inverse = np.unique(code_points, return_inverse=True)
    char_classes = np.array(
        [_class_of(chr(code_point)) for code_point in unique_code_points], np.uint8
    )[inverse]
    classes[non_ascii] = char_classes[np.cumsum(data[non_ascii] >= 0xC0) - 1]
    return classes


def find_token_bounds(
    data: np.ndarray, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each token. The text must end with a ``MARK`` character."""
    runs = np.minimum(classes, LETTER)
    is_start = (runs != np.roll(runs, 1)) | (runs == MARK) & (data >> 6 != 2)
    return (
        np.flatnonzero(is_start & (runs != BLANK)),
        np.flatnonzero(np.roll(is_start, -1) & (runs != BLANK)) + 1,
    )


def extract_token_features(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct token's symbol and whether it is a number greater than 255."""

    def to_mask(condition: pa.Array) -> np.ndarray:
        return condition.to_numpy(zero_copy_only=False)

    data, offsets = flatten_bytes(tokens)
    classes = classify_bytes(data)
    sizes = np.diff(offsets)
    digit_counts = np.diff(compute_prefix_sums(classes == DIGIT)[offsets])
    shape_rules = [
        (digit_counts == sizes, NUMBER),
        (digit_counts > 0, np.where(sizes < 16, CODE, LONG_CODE)),
        (
            to_mask(pc.utf8_is_upper(tokens)),
            np.where(pc.utf8_length(tokens).to_numpy() == 1, INITIAL, CAPITALS),
        ),
        (to_mask(pc.utf8_is_upper(pc.utf8_slice_codeunits(tokens, 0, 1))), CAPITALISED),
    ]
    shapes = np.select(*zip(*shape_rules, strict=True), LOWER)
    marks = np.flatnonzero(classes[offsets[:-1]] == MARK)
    shapes[marks] = [
        ord(_normalize_punctuation(mark)) for mark in tokens.take(marks).to_pylist()
    ]
    word_to_cue = {
        word: CUE_IDS[role] for role, words in CUE_WORDS.items() for word in words
    }
    cues = pc.take(
        list(word_to_cue.values()),
        pc.index_in(pc.utf8_lower(tokens), pa.array(word_to_cue)),
    ).fill_null(0)
    is_large = (digit_counts == sizes) & (
        (sizes > 3) | (sizes == 3) & to_mask(pc.greater(tokens, "255"))
    )
    return (cues.to_numpy() << 8 | shapes).astype(np.int32), is_large


def _normalize_punctuation(mark: str) -> str:
    char = unicodedata.normalize("NFKC", mark)[0]
    return (
        char
        if char.isascii()
        else _PUNCTUATION_TO_ASCII.get(
            char, _PUNCTUATION_TO_ASCII.get(unicodedata.category(char), "*")
        )
    )
