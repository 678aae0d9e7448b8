"""Letter counting and dominant Unicode script detection."""

import sys

import numpy as np
import pyarrow as pa
import regex

from closebook.llm.ragged import Ragged

# Unicode 16 scripts. "Common" is also the fallback for newer scripts and texts without letters.
SCRIPTS = (
    """Common Adlam Ahom Anatolian_Hieroglyphs Arabic Armenian Avestan Balinese Bamum
    Bassa_Vah Batak Bengali Bhaiksuki Bopomofo Brahmi Braille Buginese Buhid Canadian_Aboriginal
    Carian Caucasian_Albanian Chakma Cham Cherokee Chorasmian Coptic Cuneiform Cypriot Cypro_Minoan
    Cyrillic Deseret Devanagari Dives_Akuru Dogra Duployan Egyptian_Hieroglyphs Elbasan Elymaic
    Ethiopic Garay Georgian Glagolitic Gothic Grantha Greek Gujarati Gunjala_Gondi Gurmukhi
    Gurung_Khema Han Hangul Hanifi_Rohingya Hanunoo Hatran Hebrew Hiragana Imperial_Aramaic
    Inscriptional_Pahlavi Inscriptional_Parthian Javanese Kaithi Kannada Katakana Kawi Kayah_Li
    Kharoshthi Khitan_Small_Script Khmer Khojki Khudawadi Kirat_Rai Lao Latin Lepcha Limbu Linear_A
    Linear_B Lisu Lycian Lydian Mahajani Makasar Malayalam Mandaic Manichaean Marchen Masaram_Gondi
    Medefaidrin Meetei_Mayek Mende_Kikakui Meroitic_Cursive Meroitic_Hieroglyphs Miao Modi Mongolian
    Mro Multani Myanmar Nabataean Nag_Mundari Nandinagari New_Tai_Lue Newa Nko Nushu
    Nyiakeng_Puachue_Hmong Ogham Ol_Chiki Ol_Onal Old_Hungarian Old_Italic Old_North_Arabian
    Old_Permic Old_Persian Old_Sogdian Old_South_Arabian Old_Turkic Old_Uyghur Oriya Osage Osmanya
    Pahawh_Hmong Palmyrene Pau_Cin_Hau Phags_Pa Phoenician Psalter_Pahlavi Rejang Runic Samaritan
    Saurashtra Sharada Shavian Siddham SignWriting Sinhala Sogdian Sora_Sompeng Soyombo Sundanese
    Sunuwar Syloti_Nagri Syriac Tagalog Tagbanwa Tai_Le Tai_Tham Tai_Viet Takri Tamil Tangsa Tangut
    Telugu Thaana Thai Tibetan Tifinagh Tirhuta Todhri Toto Tulu_Tigalari Ugaritic Vai Vithkuqi
    Wancho Warang_Citi Yezidi Yi Zanabazar_Square""".split()
)
# Match a letter or mark. The number of the matching capture group is its index in SCRIPTS.
_SCRIPT_PATTERN = "|".join(rf"(\p{{Script={script}}})" for script in SCRIPTS[1:])
_LETTER_PATTERN = rf"(?=[\p{{L}}\p{{M}}])(?:{_SCRIPT_PATTERN}|.)"


def count_letters(code_points: Ragged) -> tuple[np.ndarray, pa.Array]:
    """Return the number of letters and marks in each text, and its dominant script.

    Ties go to the script that comes first alphabetically.
    """
    distinct_code_points = np.flatnonzero(np.bincount(code_points.values)).tolist()
    matches = regex.finditer(_LETTER_PATTERN, "".join(map(chr, distinct_code_points)))
    script_by_code_point = {ord(match[0]): match.lastindex or 0 for match in matches}
    script_ids = np.unique([0, *script_by_code_point.values()])
    column_lookup = np.full(sys.maxunicode + 1, len(script_ids), np.uint8)
    column_lookup[list(script_by_code_point)] = np.searchsorted(
        script_ids, list(script_by_code_point.values())
    )

    n_cols = len(script_ids) + 1
    bin_ids = code_points.rows() * n_cols + column_lookup[code_points.values]
    counts = np.bincount(bin_ids, minlength=len(code_points) * n_cols).reshape(
        -1, n_cols
    )[:, :-1]
    return counts.sum(axis=1), pa.array(SCRIPTS).take(
        script_ids[(counts * (script_ids > 0)).argmax(axis=1)]
    )
