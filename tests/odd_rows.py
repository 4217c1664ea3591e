"""Generate random extracts from low-cardinality values to force duplicates and key collisions.

Only identifiers are unique and non-null. All names, SIDs, hashes and malformed strings are
synthetic test data.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

BASE_DN = "DC=example,DC=org"

# The second timestamp falls in the North American daylight saving time gap.
TIMESTAMPS = [
    datetime(2024, 1, 5, 0, 7),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 9, 30, 23, 59, 59),
    datetime(2024, 10, 1),
    datetime(2024, 12, 31, 12, 0),
]
AMOUNTS = [
    Decimal(text) for text in ("0", "5", "-5", "7.25", "0.00001", "364611916245.38286")
]
LOGONS = [
    "0",
    "1",
    "19",
    "+5",
    "5\n",
    "never",
    "0133485408001234567",
    "133724736000000000",
]
LOGONS += ["133723872000000000", "2650467743999999999", "2650467744000000000", "9" * 30]
SIDS = [
    b"",
    b"\x01",
    b"\x7f\xff",
    b"\x80\x00",
    bytes.fromhex("0100000000000005"),
    bytes.fromhex("0101ffffffffffffffffffff"),
    bytes.fromhex("01020000000000051500000001020304"),
    bytes.fromhex("010200000000000515000000"),
]


class RandomDataGenerator(random.Random):
    def maybe(self, *values, nulls=0.1):
        return None if self.random() < nulls else self.choice(values)

    def restyle(self, text):
        """Randomly vary the case of ``text`` or pad it with spaces."""
        if text is None:
            return None
        return self.choice(
            [text, text, text, text.upper(), text.lower() + "  ", " " + text]
        )


def generate_edge_case_extracts(seed):
    rng = RandomDataGenerator(seed)
    return (
        _generate_ledger_extracts(rng)
        | _generate_address_extracts(rng)
        | _generate_directory_extracts(rng)
        | _generate_login_extracts(rng)
    )


def _generate_ledger_extracts(rng):
    mappings = [
        (1, 10),
        (2, 10),
        (2, 10),
        (3, 11),
        (4, 11),
        (5, 11),
        (11, 12),
        (12, 13),
        (6, 6),
    ]
    mappings += [
        (7, 10),
        (7, 11),
        (8, None),
        (None, 10),
        (None, None),
        (9, 9),
        (9, 17),
        (9, None),
    ]
    mappings += [(14, 15), (15, 14), (16, 14)]
    codes = (
        "1-20-3-4-5   ",
        "1-03-3-4-5",
        "1-20-3-4",
        "1-x-3-4-5",
        " 1-7-3-4-5",
        "1-9-3-4-5\n",
        "",
    )

    def pick_account():
        return rng.maybe(*range(19))

    def make_line(line_id):
        posted_at = rng.maybe(*TIMESTAMPS)
        loaded_at = (posted_at or TIMESTAMPS[3]) + timedelta(
            hours=rng.choice([0, 24, 25])
        )
        doc_id = rng.maybe(1, rng.randrange(70), rng.randrange(70), nulls=0.02)
        amount = rng.maybe(*AMOUNTS, nulls=0.03)
        return (
            line_id,
            doc_id,
            pick_account(),
            amount,
            rng.maybe("Fuel", "a\nb", ""),
            posted_at,
            loaded_at,
        )

    lines = [make_line(line_id) for line_id in rng.sample(range(1000), 400)]
    lines += [(line_id + 1000, *rest) for line_id, *rest in lines[:25]]
    lines += [
        (
            2000 + 2 * doc_id + side,
            doc_id,
            side + 1,
            AMOUNTS[side + 1],
            None,
            None,
            TIMESTAMPS[0],
        )
        for doc_id in range(70, 76)
        for side in (0, 1)
    ]
    headers = [
        (n, pick_account(), pick_account(), pick_account(), rng.maybe(*TIMESTAMPS))
        for n in range(5, 74)
    ]
    return {
        "account_map": [
            (old, rng.maybe(*codes), rng.maybe(*codes), new) for old, new in mappings
        ],
        "ledger_headers": [*headers, (74, 1, 10), (75, None, None), (90, 1, 2)],
        "ledger_lines": lines,
        "journal_map": mappings,
        "journal_lines": lines[::2],
        "asset_lines": [
            (rng.randrange(4), *row[1:4]) for row in rng.choices(lines, k=80)
        ],
    }


def _generate_address_extracts(rng):
    names = [
        "Mill Road",
        "MILLROAD ",
        "Mill Rd.",
        "Mil Road",
        "Mill\tRoad",
        "Éa St",
        "Ea Street",
    ]
    names += [
        "Oak Hollow Crescent",
        "Oak Hollow Crescents",
        "3 Main",
        "\U0001d538\U0001d539 Ln",
    ]
    names += ["ab", "", "  "]

    def make_address():
        return rng.choice(["1 ", "12 ", "12A ", "123", ""]) + rng.choice(names)

    def pick_foreign_key():
        return rng.maybe(0, rng.randrange(80), nulls=0.6)

    def make_civic_address(address_id):
        parts = (
            rng.maybe("1", "12 ", "123", ""),
            rng.maybe("", "  ", "a", "2"),
            rng.maybe(*names),
        )
        return address_id, *parts, pick_foreign_key(), pick_foreign_key()

    return {
        "roads": list(
            enumerate([*names[7:9], *[rng.maybe(*names[::2]) for _ in range(14)]])
        ),
        "gis_addresses": [
            (n, rng.maybe(*names), rng.maybe(make_address()), pick_foreign_key())
            for n in range(1, 60)
        ],
        "civic_addresses": [
            make_civic_address(address_id) for address_id in range(150)
        ],
    }


def _generate_directory_extracts(rng):
    parent_dns = [
        f"OU=Roads,OU=Works,{BASE_DN}",
        f"ou=A\\, B,{BASE_DN}",
        f"CN=Users,{BASE_DN}",
        BASE_DN.upper(),
    ]
    parent_dns += [
        f"OU=Far\\\\,DC=north,{BASE_DN}",
        "OU=X,DC=other,DC=org ",
        f"X{BASE_DN}",
        f"bare,,{BASE_DN}",
    ]
    cn_prefixes = "Jo", "Doe\\, Jo", "É=", "\U0001d538"
    entry_dns = [
        f"CN={rng.choice(cn_prefixes)}{n},{rng.choice(parent_dns)}" for n in range(110)
    ] + [BASE_DN, "alone"]
    group_dns = entry_dns[:30]
    user_dns = entry_dns[30:]
    accounts = (
        [f"acct{n}" for n in range(70)]
        + ["svc_audit"] * 4
        + ["svcX", "pc$", "*", "", " "]
    )

    def pick_dn(candidates):
        dn = rng.maybe(*candidates, "CN=Gone,OU=X", "a,OU=X", nulls=0.05)
        return dn and rng.choice([dn, dn.upper(), dn.lower()])

    def make_entry(dn):
        object_classes = (
            [["group"], ["top", "Group"], ["group", "user"]] if dn in group_dns else []
        )
        object_classes = object_classes or [
            ["user"],
            ["user"],
            ["user"],
            [None, "USER"],
            ["contact"],
            [],
        ]
        members = [pick_dn(group_dns) for _ in range(rng.randrange(3))]
        members += [pick_dn(user_dns) for _ in range(rng.randrange(9))]
        return {
            "dn": dn,
            "cn": rng.maybe(
                "x Admins", "x OLD", "a Team b", "x service desk", "admins", "y", "z"
            ),
            "object_class": rng.choice(object_classes),
            "object_category": rng.choice(
                ["Person"] * 5 + ["PERSON", "Computer", "person "]
            ),
            "account": rng.restyle(rng.maybe(*accounts)),
            "given_name": rng.maybe("Jo", "", nulls=0.3),
            "surname": rng.maybe("Doe", nulls=0.3),
            "title": rng.maybe("Clerk", "Clerk", "Clerk", "CEO  ", " CEO"),
            "mail": rng.maybe(
                *[f"m{n}@Example.org" for n in range(99)], *["x@example.org ", ""] * 5
            ),
            "telephone": rng.maybe("555", nulls=0.5),
            "employee_id": rng.restyle(rng.maybe(*accounts, nulls=0.7)),
            "last_logon": rng.maybe(*LOGONS),
            "manager": pick_dn(user_dns[:25] + group_dns[:2]),
            "account_control": rng.maybe(512, 514),
            "members": rng.maybe(members, members, members, user_dns[:9] + members[:1]),
        }

    def make_position():
        position_codes = [f"P{n}" for n in range(6)]
        return {
            "login_name": rng.restyle(rng.maybe(*accounts, "gone", nulls=0.03)),
            "emp_no": rng.maybe("E1", "e1", *[f"E{rng.randrange(70)}"] * 6),
            "position_code": rng.maybe(*position_codes),
            "position_desc": rng.maybe("Clerk", "clerk", "Ａ", "\U0001d538"),
            "job_code": rng.maybe("J", "J", "J", "j", nulls=0.03),
            "locn": rng.maybe("L", nulls=0.03),
            "locn_desc": rng.maybe("Hall", "Yard"),
            "reports_to_position": rng.maybe(*position_codes, "P99"),
            "effective_at": rng.maybe(
                *TIMESTAMPS, TIMESTAMPS[0] + timedelta(minutes=rng.randrange(9))
            ),
        }

    entries = [make_entry(dn) for dn in entry_dns]
    # For any seed, include a deep chain of nested groups with a cycle at the top and a user at the bottom.
    for n in range(9):
        entries[n]["members"] = [*(entries[n]["members"] or []), group_dns[n + 1]]
    entries[2]["members"].append(group_dns[0])
    entries[9]["members"] = [BASE_DN]
    entries[entry_dns.index(BASE_DN)] |= {
        "object_class": ["user"],
        "account": "Svc_Audit",
    }
    positions = [make_position() for _ in range(260)]
    return {"directory_entries": entries, "positions": positions + positions[:9]}


def _generate_login_extracts(rng):
    servers = ["A", "a", "B\\TEST", "C/1 %", "D", "E"]
    names = [
        "sa",
        "app",
        "o'x",
        "a]b",
        "É" * 128,
        "",
        "OTHER\\acct1",
        "EXAMPLE\\",
        "EXAMPLE\\gone",
    ]
    windows_names = [f"EXAMPLE\\acct{n}" for n in range(25)]
    databases = ["master", "MSDB ", "billing", "Billing ", "old]", "gis"]
    version_banners = [
        "v 8.00.760",
        "2008 R2 - 10.50.1600",
        "9.0",
        "none",
        None,
        "build 112.3",
    ]

    def pick_flag():
        return rng.maybe(0, 0, 1, nulls=0.2)

    def make_catalog_row():
        name = rng.restyle(rng.maybe(*rng.choice([names, windows_names]), nulls=0.03))
        sid = rng.maybe(*SIDS, *[rng.randbytes(1)] * 12)
        fields_by_view = {
            "principals": {
                "sid": sid,
                "login_type": rng.maybe(*"SSUGRs"),
                "is_disabled": pick_flag(),
                "default_database": rng.maybe(*databases, "gone"),
            },
            "access": {"has_access": pick_flag(), "deny_login": pick_flag()},
            "policy": {
                "password_hash": rng.maybe(b"", b"\x00\xab"),
                "is_policy_checked": pick_flag(),
                "is_expiration_checked": pick_flag(),
            },
            "legacy": {
                "sid": sid,
                "password_hash": rng.maybe(b"", b"\x0f", nulls=0.3),
                "xstatus": rng.maybe(0, 1, 4, 5, 2050, 2052),
                "remote_server_id": rng.maybe(3, nulls=0.8),
            },
            "Principals": {"sid": sid, "login_type": "S"},
        }
        view = rng.choice(list(fields_by_view))
        server = rng.choice([*servers[:5], "unlisted"])
        return {
            "server_name": server,
            "catalog_view": view,
            "login_name": name,
        } | fields_by_view[view]

    def make_user():
        name = rng.restyle(rng.choice(names))
        return rng.choice(servers), rng.choice(databases), name, rng.maybe(*SIDS)

    targets = ["D", "D", "D", "nowhere", "D", None]
    database_lists = [databases, [None, *databases[2:]], None, [], databases, databases]
    catalog = [make_catalog_row() for _ in range(500)]
    users = [make_user() for _ in range(250)]
    return {
        "servers": list(
            zip(
                servers,
                version_banners,
                TIMESTAMPS + TIMESTAMPS,
                database_lists,
                targets,
            )
        ),
        "login_catalog": catalog + catalog[:20],
        "db_users": users + users[:20],
    }
