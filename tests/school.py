"""School test data with one student per sync rule. All people and the password are fictitious."""

DOMAIN = "s.example"
ROLE = "Reset Student PW"
NORTH = "/Students/North"
SOUTH = "/Students/South"


def user(username, first_name, last_name, org_unit, suspended, region, group):
    email = username and f"{username}@{DOMAIN}"
    return (
        email,
        first_name,
        last_name,
        org_unit,
        suspended,
        "000123",
        "on",
        region,
        f"{group}@g.example",
    )


ROSTER = [
    user("ann", "Ann", "Ash", NORTH, "off", "North", "north"),  # in sync
    user("bob", "Bob", "Birch", f"{NORTH}/A", "off", "North", "north"),  # new
    user("cat", "Cat", "Cedar", NORTH, "on", "North", "intake"),  # new but suspended
    user("dan", "Daniel", "Dale", NORTH, "off", "North", "north"),  # first name changed
    user("eve", "Eve", "Elm", SOUTH, "off", "South", "south"),  # last name changed
    user("fay", "Fay", "Fir", SOUTH, "off", "South", "south"),  # org unit changed
    user("gus", "Gus", "Glen", SOUTH, "on", "South", "south"),  # to suspend
    user("hal", "Hal", "Holt", SOUTH, "off", "South", "south"),  # to reactivate
    user(
        "ivy", "Ivy", "Isle", SOUTH, "on", "South", "closed"
    ),  # suspended in both tables
    user(
        "jon", "Jon", None, NORTH, "off", "North", "north"
    ),  # null last name in both tables
    user("Kim", "Kim", "Kew", NORTH, "off", "North", "north"),  # email differs in case
    user(
        "lee", "Lee", "Lake", NORTH, None, "North", "north"
    ),  # new with a null suspended flag
    user("max", "Max", "Moor", NORTH, "off", None, "north"),  # new without a region
    user(
        "ned", "Ned", "Nook", SOUTH, "ON", "South", "south"
    ),  # uppercase suspended flag
    user(
        "oli", "Oli", "Oak", SOUTH, "off", "South", "south"
    ),  # account's suspended flag is null
]

ACCOUNTS = [
    ("ann@s.example", "Ann", "Ash", NORTH, False),
    ("dan@s.example", "Dan", "Dale", NORTH, False),
    ("eve@s.example", "Eve", "Eld", SOUTH, False),
    ("fay@s.example", "Fay", "Fir", NORTH, False),
    ("gus@s.example", "Gus", "Glen", SOUTH, False),
    ("hal@s.example", "Hal", "Holt", SOUTH, True),
    ("ivy@s.example", "Ivy", "Old", SOUTH, True),
    ("jon@s.example", "Jon", None, NORTH, False),
    ("kim@s.example", "Kim", "Kew", NORTH, False),
    ("ned@s.example", "Ned", "Nook", SOUTH, True),
    ("oli@s.example", "Oli", "Oak", SOUTH, None),
    ("yan@s.example", "Yan", "Yew", "/Students/Northeast", False),
    ("zed@s.example", "Zed", "Zinn", f"{NORTH}/Annex", False),
    ("tom@staff.example", "Tom", "Tarn", SOUTH, False),
]

DESIRED_GRANTS = [
    ("amy@staff.example", NORTH, "North"),
    ("amy@staff.example", SOUTH, "South"),
    ("Ben@staff.example", NORTH, "North"),
    ("cal@staff.example", SOUTH, "South"),
    ("dee@staff.example", None, "North"),
    ("eli@staff.example", NORTH, "North"),
    ("eli@staff.example", NORTH, "North"),
]

CURRENT_GRANTS = [
    ("Amy@Staff.example", NORTH, ROLE),
    ("ben@staff.example", NORTH, ROLE),
    ("cal@staff.example", SOUTH, ROLE),
    ("cal@staff.example", SOUTH, ROLE),
    ("dee@staff.example", None, ROLE),
    ("eli@staff.example", NORTH, "Help Desk"),
    ("old@staff.example", NORTH, ROLE),
]

MEMBERS = [
    ("north@g.example", "ann@s.example", "MEMBER"),
    ("north@g.example", "dan@s.example", "MEMBER"),
    ("north@g.example", "fay@s.example", "MEMBER"),
    ("north@g.example", "zed@s.example", "MANAGER"),
    ("north@g.example", "amy@staff.example", "OWNER"),
    ("south@g.example", "eve@s.example", "MEMBER"),
    ("south@g.example", "gus@s.example", "MEMBER"),
    ("closed@g.example", "ivy@s.example", "MEMBER"),
]


def names(df, email_col):
    """Return the local parts of an email column as a sorted, space-separated string."""
    return " ".join(
        sorted(row[0].partition("@")[0] for row in df.select(email_col).collect())
    )
