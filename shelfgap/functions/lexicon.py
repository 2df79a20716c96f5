"""Word lists and constants used for cleaning, labelling and matching."""

# Exchange rate in riyals per dollar; the riyal is pegged.
SAR_PER_USD = 3.75

# Currency markers in a price string that identify a US listing.
DOLLAR_MARKS = ("$", "USD")

# Markers removed by the strict price parser, in this order. The first is the Unicode right-to-left mark.
CURRENCY_MARKS = ("\u200f", "ريال", "$", "USD")

# Strings treated as null in a CSV extract.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Arabic-to-English replacements for title words, applied in this order.
TRANSLATIONS = (
    ("سامسونج", "samsung"),
    ("جالكسي", "galaxy"),
    ("تاب", "tab"),
    ("أبل", "apple"),
    ("ابل", "apple"),
    ("آيباد", "ipad"),
    ("ايباد", "ipad"),
    ("اير", "air"),
    ("برو", "pro"),
    ("ماك بوك", "macbook"),
    ("ساعة", "watch"),
    ("بوصة", "inch"),
    ("انش", "inch"),
    ("جيجابايت", "gb"),
    ("جيجا", "gb"),
    ("تيرابايت", "tb"),
)

# Title words that don't help identify a product.
STOP_WORDS = ("case", "cover", "for", "with", "gen", "generation")

# English and Arabic keywords by brand; the first matching brand takes precedence.
BRAND_KEYWORDS = {
    "Apple": ("apple", "أبل"),
    "Honor": ("honor", "هونر"),
    "Samsung": ("samsung", "سامسونج"),
    "Lenovo": ("lenovo", "لينوفو"),
    "Dell": ("dell", "ديل"),
    "Asus": ("asus", "اسوس"),
    "Acer": ("acer", "ايسر"),
    "Microsoft": ("microsoft", "مايكروسوفت"),
    "HP": ("hp", "اتش بي"),
}

# Keywords by device category; the first matching category takes precedence.
CATEGORY_KEYWORDS = {
    "Laptop": ("laptop", "لاب توب", "macbook"),
    "Phone": ("phone", "جوال"),
    "TV": ("tv", "تلفزيون"),
    "Ipad": ("ipad", "ايباد"),
    "Tablet": ("tablet", "تابلت"),
}

# Brand names used by the marketplace dashboard, in order of precedence.
LISTED_BRANDS = (
    "HP",
    "Apple",
    "Huawei",
    "Dell",
    "Lenovo",
    "Asus",
    "Acer",
    "Samsung",
    "MacBook",
    "Microsoft",
    "Honor",
    "هونر",
    "آبل",
)

# Dashboard defaults for values missing from the source data.
DASHBOARD_DEFAULTS = {
    "product_availability": "In Stock",
    "delivery": "Free Shipping",
    "product_photo": "No Image",
}
