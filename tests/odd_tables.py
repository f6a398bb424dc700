"""Small edge-case tables. All names, messages and malformed lines are synthetic."""

from datetime import date, timedelta

from tests.support import EPOCH, at

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
NO_BREAK = "\N{NO-BREAK SPACE}"
# These two characters sort in opposite orders by code point and by UTF-16 code unit.
HIGH_LETTER = "\N{FULLWIDTH LATIN SMALL LETTER Z}"
EMOJI = "\N{SLIGHTLY SMILING FACE}"
ACCENTS = "\N{LATIN SMALL LETTER E WITH ACUTE} e\N{COMBINING ACUTE ACCENT}"


def _with_redeliveries(records):
    """Add duplicate records to simulate both immediate and late redelivery."""
    return [*records[:3], *records, *records[:6], *records[::4]]


_WORD_RECORDS = [
    (0, 1, 1, "a b a", at(0), at(0)),
    (0, 2, 1, " a  bad bad ", at(-1), at(2.999999)),
    (0, 63, None, "", at(239.999999), at(3)),
    (0, 64, 2, "   ", at(240), at(3)),
    (1, 1, 3, None, None, at(-0.000001)),
    (1, 2, None, "bad worse null", None, at(6)),
    (1, 2**40, 1, f"{HIGH_LETTER} {EMOJI} {ACCENTS}", EPOCH, at(9)),
    (1, 5, 4, f'x\ty\nz\r q{NO_BREAK}r \\ "', EPOCH - timedelta(seconds=61), at(11.5)),
    (2, -3, 4, "worse A a", at(-840), at(0)),
    (2, 7, 5, "edge bad", at(-900), at(0)),
    (2, 8, 5, "edge", at(-1000), at(0)),
    (2, 9, 5, "edge", at(-1000), at(-0.000001)),
    (2, 10, 1, "a b a", at(86_400), at(3600.123456)),
    (2, 11, 6, " ".join(f"w{index % 13}" for index in range(2000)), at(5), at(12)),
    (3, 1, 7, "always", at(100), at(100)),
    (3, 2, 7, f"{BOM}a", at(101), at(-3601)),
]

_ORDER_PAYLOADS = [
    "5",
    "x",
    " +007\t\n",
    None,
    "-3",
    "",
    " \x00",
    "\x1f4",
    "\x7f4",
    "0",
    "-0",
    "1.0",
    "1e2",
    "1 2",
    f"{NO_BREAK}3",
    "-",
    "+",
    "--1",
    str(INT_MAX),
    str(INT_MAX),
    str(INT_MAX + 1),
    str(INT_MIN),
    str(INT_MIN - 1),
    "9" * 50,
    "0" * 50 + "8",
    "\N{ARABIC-INDIC DIGIT THREE}",
]
_ORDER_RECORDS = [
    (
        index % 3,
        index * 7,
        (1, 2, None, 404, 3)[index % 5],
        payload,
        None,
        at(index * 0.35 - 4),
    )
    for index, payload in enumerate(_ORDER_PAYLOADS)
] + [(9, 1, 8, "only junk", at(0), at(500))]

_CONTENTS = [
    f"{BOM}a b\n{BOM}\n",
    "",
    "\n",
    "\r",
    "a b\r\nb  a \r\n",
    "a\rb\n\r\n\nbad",
    "   \n,,,\n,a,,b,,",
    f'"x,y",{EMOJI}\t{ACCENTS}\n',
    "a b\r\nb  a \r\n",
    "a " * 40_000,
    "null\x00\x0b\x85 always\n\r",
]

_JSON_LINES = [
    f'{BOM}{{"name":"Ann","age":30}}',
    '{"name":"Ann","age":30}',
    ' {"age": 30, "name": "Ann"}\t',
    '{"name":\n"Ann",\r"age":30}',
    '{"name":"A\nn"}',
    '{"name":"ann","age":30,"zip":1,"credit":1,"memo":null}',
    '{"name":"Ann ","age":30,"zip":"01","credit":2.5,"likes":[1,"a"]}',
    '{"name":"","age":0,"vip":true}',
    '{"name":"null","age":null,"guardian":{"name":5,"age":"x"}}',
    "{}",
    '{"Name":"Bo","AGE":"x","big":99999999999999999999}',
    r'{"name":"q\"\\\n","age":9223372036854775807}',
    '{"name":"Bo","age":9223372036854775808}',
    '{"name":"Bo","age":"7"}',
    '{"name":"Bo","age":7.0}',
    '{"name":"Bo","age":true}',
    '{"name":7,"age":"7"}',
    '{"name":["Bo"]}',
    '{"name":"Bo"} trailing',
    '{"name":"Bo"}{"name":"Bo"}',
    "{'name':'Bo'}",
    '[{"name":"Bo"}]',
    '{"name":"Bo',
    "null",
    "plain text",
    "",
    " \t",
]

_ADDRESSES = [
    "10.0.0.1",
    "010.000.000.001",
    "10.0.0.255",
    "10.0.1.0",
    "10.1.0.0",
    "0.0.0.0",
    None,
    "",
    "255.255.255.255",
    "10.0.0.256",
    " 10.0.0.1",
    "10.0.0.1\n",
    "10.0.0",
    "1.300",
    "...",
    "1..2",
    "10.0.0.1.",
    "10.0.0.-3",
    "+1.2",
    "1.2.3.4.5.6.7.8.9",
    "255.0.0.0.0.0.0.0",
    "9" * 20,
    "2001:db8::1",
    "10.0.0.1:80",
    "192.168.0.7",
    "11.0.0.0",
    "10.0.1.0",
    "10.0.0.255",
]
_LOGINS = [
    (index, (1, 2, 3, None, 404, 6, 7)[index % 7], ip, at(index * 9000 - 20_000))
    for index, ip in enumerate(_ADDRESSES)
]

EDGE_CASE_TABLES = {
    "word_messages": _with_redeliveries(_WORD_RECORDS),
    "order_messages": _with_redeliveries(_ORDER_RECORDS),
    "text_files": [
        (index - 2, "_same.gz", text) for index, text in enumerate(_CONTENTS)
    ],
    "user_json_lines": list(enumerate(_JSON_LINES)),
    "app_users": [
        (1, "Ann", 30),
        (2, "Ann", 30),
        (3, None, None),
        (4, "", INT_MAX),
        (5, "null", INT_MAX),
        (6, f"O'Neil \\ {EMOJI} ", None),
        (0, "Cy", -1),
        (-5, "Cy", -1),
        (6_249_999, "ANN", 30),
        (6_250_000, "n" * 40_000, 0),
        (99_999_999, None, 30),
        (100_000_000, "Di", 1990),
        (2**62 + 1, "Di", None),
    ],
    "user_tags": [
        *[(1, "a")] * 60,
        *[(1, tag) for tag in (None, "", "null", "o", EMOJI, HIGH_LETTER, " a", "b")],
        (2, "a"),
        (3, "ageless"),
        (None, None),
        (None, None),
        (None, "a"),
        (404, "unknown"),
    ],
    "user_scores": [
        (-(2**63), 1, None, date(2025, 5, 1)),
        (2**63 - 1, 1, INT_MAX, date(2025, 5, 1)),
        (7, 1, INT_MAX, date(2025, 5, 2)),
        (3, 1, INT_MAX, date(2025, 5, 2)),
        (9, None, INT_MIN, None),
        (8, None, INT_MIN, None),
        (20, 2, -3, None),
        (21, 2, 10, date(2025, 5, 1)),
        (5000, 9, None, None),
        (22, 10, 9, date(2025, 5, 3)),
    ],
    "logins": _with_redeliveries(_LOGINS),
    "order_counters": [(1, 5), (3, 2**40), (6, None)],
    "word_rules": [
        ("a", INT_MAX),
        ("b", 0),
        ("", 1),
        ("edge", -2),
        ("absent", 4),
        ("null", 3),
    ],
    "deny_words": [
        (1, "bad", at(0), at(9)),
        (2, "bad", at(2), at(6)),
        (3, "worse", at(6), None),
        (4, None, EPOCH, None),
        (5, "always", EPOCH, None),
        (6, "a ", EPOCH, None),
        (7, "", at(6), at(12)),
        (8, EMOJI, at(9), at(10)),
        (9, HIGH_LETTER, at(9), at(10)),
    ],
    "ip_ranges": [
        (1, "10.0.0.0", "10.255.255.255", "wide"),
        (5, "10.0.0.0", "10.0.0.255", "later twin"),
        (2, "010.0.0.0", "10.0.0.255", "earlier twin"),
        (3, "10.0.0.255", "10.0.1.0", None),
        (4, "192.168.0.9", "192.168.0.1", "reversed"),
        (6, "192.168.0.0/24", "192.168.0.255", "malformed"),
        (7, None, "192.168.0.255", "open"),
        (8, "255.255.255.255", "255.255.255.255", "last"),
        (9, "0.0.0.0", "0.0.0.0", "first"),
    ],
}
