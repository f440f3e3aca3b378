"""Edge-case rows for every input table.

All names, addresses and phone numbers are synthetic, and malformed values are intentional.
"""

from datetime import UTC, datetime, timedelta

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
NOON = datetime(2025, 3, 10, 12, tzinfo=UTC)
LONG_NAME = " ".join(f"word{i % 70}" for i in range(300))
MANY_PHONES = " / ".join(f"555-01{i:02d}" for i in range(12))

_LISTINGS = [
    (-1, None, None, None, None, None, None),
    (-2, "", " ", '""', "''", "\t\n", ""),
    (
        -3,
        "a",
        "Oak  Hill \n Nursery",
        "1 Main St",
        "00601",
        "555-0100",
        " two  spaces ",
    ),
    (-3, "a", "Oak Hill Nursery", "", "00601", None, "tab\tand\r\nline"),
    (-3, "a", "Oak Hill Nursery", None, "00601", None, 'back\\slash, "quote"'),
    (-4, "b", "1 Main St", "Oak Hill Nursery", "00601", "555-0100 x12", None),
    (-5, None, "“Ôak Hïll Nursery”", "1\xa0Main St", "00601", "555–0100", None),
    (LARGEST, "a", "Straße ŒUF Łódź 😀 Day Care", "2 Lake Rd", "7", "555-0142", None),
    (
        SMALLEST,
        "b",
        "strasse oeuf lodz 😁 day care",
        "2 Lake Rd.",
        "7",
        "5550142",
        None,
    ),
    (-6, "a", "Йошкар ガギグ", "x", "x", "x", None),
    (-7, "b", "йошкар ガギグ", "x", "x", "x", None),
    (-8, "a", LONG_NAME, "3 Long Way", "00602", MANY_PHONES, LONG_NAME),
    (-9, "b", LONG_NAME + "s", "3 Long Way", "00602", MANY_PHONES, None),
    (-10, "a", "a:b", "ab", "c", None, None),
    (-11, "a", "a", "ab", "b:c", None, None),
    # Three groups of duplicates: matching each other, not matching, and with no blocking key.
    *[
        (-100 - n, "abc"[n % 3], "Same Site", "4 Copy St", "00603", "555-0177", None)
        for n in range(20)
    ],
    *[(-200 - n, "a", None, None, None, "555-0188", None) for n in range(18)],
    *[(-300 - n, "b", "Keyless Site", "5 Far Rd", None, None, None) for n in range(17)],
    (-12, "b", "Same Site", "4 Copy St", "00603", None, None),
    (-13, "c", "Same Sight", "44 Copy Street", "00603", "555-0177", None),
]

_FEED_LINES = [
    None,
    "",
    " ",
    "Id,Site name,Address,Zip,Phone",
    ",,,,",
    "1,too,few",
    "1,too,many,fields,in,this",
    '1,"unclosed,b,c,d',
    '1,"closed"early,b,c,d',
    '1,bare"quote,b,c,d',
    "1,bare\nbreak,b,c,d",
    "1,a,b,c,trailing break\n",
    "1.0,a,b,c,d",
    "\t1,a,b,c,d",
    "٣,a,b,c,d",
    "9223372036854775808,a,b,c,d",
    '"1\n",a,b,c,d',
    '"+000000000000000000000007000",,"",\\,"a ""b"", \r\nc😀"',
    "-9223372036854775808,Moved Away,9 Elsewhere,00609,",
    " -119 ,Other Site,8 New St,00608,555-0155",
    "-400,Same Site,4 Copy St,00603,555-0177",
    "-401,Same Site,4 Copy St,00603,555-0177",
    "-13,Same Sight,44 Copy Street,00603,555-0177",
    '-402,"' + 'long ""quoted"" text ' * 3000 + '",,,',
]
_FEED = [
    (-i, [None, "", "a"][i % 3], None if i % 7 == 0 else NOON, line)
    for i, line in enumerate(_FEED_LINES, start=1)
]

_ANSWERS = [
    (-3, -3, "y", 0),
    (-3, 10**12, "y", 0),
    (-3, -4, "n", 0),
    (-4, -3, "y", 1),
    (-4, -5, "y", 0),
    (-3, -5, "n", 0),
    (-6, -7, "Y", 0),
    (-6, -7, "y", 0),
    (-8, -9, "y", 0),
    (-9, -8, "u", 1),
    (LARGEST, SMALLEST, "y", 0),
    (-1, -2, "y", 0),
]


def _make_publication(pid, pkey, authors, title, year):
    return (authors, None, title, year, None, None, None, pid, pkey, *[None] * 5)


_PUBLICATIONS = [
    _make_publication(-1, "", None, None, None),
    ("", " ", '""', -(2**31), "", "", "", -2, "odd/empty", 999, -1, -2, 99999, -3),
    _make_publication(
        -3, "odd/é", "A. Öne|B. Two", "On twenty characters, at least", -1999
    ),
    _make_publication(
        -3, "odd/é", "A. Öne|B. Two", "On twenty characters, at least", -1999
    ),
    _make_publication(
        -4, " odd ", "Two, B|One, A", 'On "twenty"\r\ncharacters 😀 at', 1999
    ),
    _make_publication(-5, " odd ", "Superseded", "Superseded \\", 1),
]

_PAIRS = [
    ("train", None, "odd/é", True),
    ("train", "", "", True),
    ("train", "odd", "odd/é", True),
    ("train", "odd/é", "odd/é", False),
    ("train", " odd ", "odd/é", True),
    ("train", "odd/é", " odd ", True),
    ("train", "odd/é", " odd ", None),
    ("train", "odd/empty", " odd ", True),
    ("train", " odd ", "odd/empty", False),
    ("test", " odd ", "odd/empty", True),
    ("test", "odd/empty", " odd ", False),
    ("validation", "odd/empty", " odd ", None),
]

_LOOKUP = [(-1, ""), (-2, None), (-3, ' "Ödd\\ 😀" '), (-4, "odd\\ 😀")]

TABLES = {
    "documents": [
        (-1, None),
        (-2, ""),
        (-3, ' a  A\ta\n"q" \\ '),
        (-4, "é é 😀 " * 300),
    ],
    "listings": [(10**6 + i, *row) for i, row in enumerate(_LISTINGS)],
    "listing_feed": _FEED + _FEED[::4],
    "listing_labels": [
        (-i, id_a, id_b, answer, NOON + timedelta(microseconds=offset_us))
        for i, (id_a, id_b, answer, offset_us) in enumerate(_ANSWERS, start=1)
    ],
    "manual_clusters": [
        *[(-3, "oak"), (-3, "oak"), (-4, "oak"), (-5, "x"), (10**12, "oak")],
        *[(-1, None), (-2, ""), (-6, "X"), (-7, "X"), (-100, "x"), (-101, "x")],
        *[(listing_id, f"label {i}") for listing_id in (-8, -9) for i in range(11)],
        *[(-102 - i, "same") for i in range(10)],
        (-12, "label 3"),
    ],
    "publications": _PUBLICATIONS,
    "publication_pairs": [(-i, *pair) for i, pair in enumerate(_PAIRS, start=1)],
    **dict.fromkeys(
        ["ptype", "pjournal", "pjournalfull", "pbooktitle", "pbooktitlefull"], _LOOKUP
    ),
}
