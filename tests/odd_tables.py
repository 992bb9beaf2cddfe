"""Small synthetic input tables with deliberately malformed data.

Values are sampled from short lists, so ties, duplicates and edge cases often occur together. Keys
are skewed: one bid, URL, office and category each account for about a third of their table's rows.
"""

from random import Random

NAMES = (
    None,
    "",
    " \t",
    "nan",
    " None",
    "Acme",
    "ACME ",
    "acme(sme)",
    "Acme (SME)( lcl )()",
    "Acme\xa0 Works",
    "ACME WORKS",
    "Acme Work",
    "Bolt",
    "Bolt & Co.",
    "Colt",
    "Olt",
    "B",
    "Émile",
    "émile\x1f",
    "Emile",
    "कवि",
    "कव",
    "Zero\N{ZERO WIDTH SPACE}",
    "Zero",
    "Zero\N{GRINNING FACE}",
    "Zero\N{FULLWIDTH DIGIT ONE}",
    'Say "hi", \\ bye',
    "((Deep))",
)
PRICES = (
    None,
    "",
    "100",
    "100",
    "100.005",
    "100.02",
    "₹1,25,000",
    " ₹\xa0250 ",
    "Rs. 500",
    "Rs.500",
    "0",
    "-5",
    "1.5 Cr.",
    "2 Cr",
    "1e3",
    "+.5",
    "7.",
    "1_000",
    "1.5d",
    "0x10",
    "nan",
    "N/A",
    "90",
    "110",
    "INR 95",
    "1 000",
)
RANKS = (None, "", "L1", "L1", "L2", "L2", "L3", "l1", "L1 ", "-")
STATUSES = (
    None,
    "",
    "nan",
    "2nd  try",
    "Qualified",
    " qualified",
    "DISQUALIFIED\xa0",
    "non-compliant",
)
REMARKS = (
    None,
    "",
    "Late",
    " late ",
    'Said "no",\nthen\r\nleft\r',
    "C:\\papers\\",
    "Ünfit " * 400,
)
DATES = (
    None,
    "",
    "31-02-2025 9:00 PM",
    "05-06-2025 25:00 PM",
    "5-6-2025 9:00 PM",
    "To be announced",
    "01-01-2024 12:00 AM",
    "15-01-2024 12:00 AM",
    "29-01-2024 12:01 AM",
    "30-01-2024 12:00 PM",
    "10-02-2024 9:00 AM",
    "10-03-2024 2:30 AM",
    "31-12-2024 11:59 PM",
    "01-07-2025 12:00 AM",
)
CATEGORIES = (
    None,
    "",
    "Ink Pad",
    "Ink Pad",
    "Ink Pad",
    "Ink Pad",
    "INK PAD",
    " , ",
    "Ink Pad, Box  File,ink pad",
    "Box File,Seal Wax,Ink Pad",
    "Seal Wax,,Box File",
)
QUANTITIES = (None, "", "1", "2", "2", "010", "0", "12 sets", "1234567890", "3\n")
PLACES = (None, "", "North", "North", "North", "North", "South", "*")
BUYER_TEXTS = (
    "Name:",
    "Name: Clerk",
    "Ministry:",
    "Ministry:\xa0Of  Ice ",
    "Office:",
    "Yard",
    " ",
)
HEADERS = (
    ("Seller Name", "Status (EMD)", "Status", "Remarks"),
    ("Seller", "Total Price", "Rank"),
    ("Position", "Seller", "Amount"),
    ("Seller", "Status", "Rank"),
    ("Seller", "EMD Status"),
    ("Bidder", "Status", "Value"),
)
