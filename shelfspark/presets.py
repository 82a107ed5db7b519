"""Default rule tables of the catalog job.

Every rule list is ordered: the first rule that matches wins.  The values
below are the catalog's business rules and must stay exactly as written;
callers can pass their own tables to the operators instead.
"""

from __future__ import annotations

# Size groups by band number: (lowest, highest, label), both ends inclusive.
SIZE_NUMBER_RANGES: tuple[tuple[int, int, str], ...] = (
    (30, 32, "Small"),
    (34, 36, "Medium"),
    (38, 40, "Large"),
    (42, 46, "Extra Large"),
)

# Size groups by the whole cleaned token, case-insensitive: (pattern, label).
# Tried after the number ranges above, in this order.
SIZE_TOKEN_PATTERNS: tuple[tuple[str, str], ...] = (
    (r"1[0-2]", "Medium"),
    (r"[1-9]", "Small"),
    (r"1[0-4]", "Medium"),
    (r"[2-4][0-6]Plus", "Extra Large"),
    (r"1X(Apparel|Plus)?", "Extra Large"),
    (r"2X(Apparel|Plus)?", "Extra Large"),
    (r"3X(Apparel|Plus)?", "Extra Large"),
    (r"Womens?X(Large)?\d*", "Extra Large"),
)

# Size groups by exact, case-sensitive token; tried last.
SIZE_EXACT_TOKENS: tuple[tuple[str, str], ...] = (("48H", "Extra Large"),)

UNKNOWN_SIZE_GROUP = "Unknown"

# Tokens that are not band sizes: letters only, or only the digits 6 to 9.
NON_BAND_PATTERNS: tuple[str, ...] = (r"^[A-Za-z]+$", r"^[6-9]+$")

# Product categories by whole-word terms in the product name: (label, terms).
CATEGORY_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Bras", ("bra", "push-up", "plunge", "demi", "balconette", "multi-way",
              "Embellished Underwire Bra", "bralette")),
    ("Tops", ("bandeau", "triangle bralette", "bralette")),
    ("Panties", ("hipster", "cheeky", "cheekster", "boyshort", "thong", "hiphugger",
                 "boybrief", "v-string", "shortie", "brief", "panty", "hipkini",
                 "cheekini", "tanga", "high cut brief", "high cut briefs")),
    ("Bikinis", ("bikini",)),
    ("Bikinis", ("vikini", "v kini")),
    ("Sleepwear and Lingerie", ("slip", "chemise", "babydoll", "teddy", "romper",
                                "camisole", "bodysuit", "bustier", "garter belt")),
    ("Tops Sport", ("legging", "short", "jogger", "tank", "top", "hoodie", "tee",
                    "shirt", "camisole", "crop", "sports bra", "shorts", "tank top")),
)

# Label for any non-NULL product name that no category rule matches.
CATEGORY_FALLBACK = "Other"

# Feature subcategories by whole-word terms in name or description: (label, terms).
SUBCATEGORY_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Seamless", ("seamless",)),
    ("Lace", ("lace",)),
    ("Mesh", ("mesh",)),
    ("Crochet", ("crochet",)),
    ("Embroidered", ("embroidered", "embroidery")),
    ("Ruched", ("ruched",)),
    ("High-Waist", ("high-waist", "high waist")),
    ("Low-Rise", ("low-rise", "low rise")),
    ("Mid-Rise", ("mid-rise", "mid rise")),
    ("Adjustable", ("adjustable",)),
    ("Push-Up", ("push-up", "push up")),
    ("Padded", ("padded",)),
    ("Unlined", ("unlined",)),
    ("Wireless", ("wireless",)),
    ("Nylon", ("nylon",)),
    ("Spandex", ("spandex",)),
    ("Cotton", ("cotton",)),
    ("Satin", ("satin",)),
    ("Polyamide", ("polyamide",)),
    ("Elastane", ("elastane",)),
)

# Colour families by plain substring of the lower-cased colour: (label, shades).
COLOR_FAMILIES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("red", ("red", "ruby", "crimson", "candy apple")),
    ("blue", ("blue", "navy", "cerulean", "indigo", "aqua", "cobalt")),
    ("green", ("green", "teal", "jade", "mint", "basil", "olive")),
    ("yellow", ("yellow", "gold", "lemon", "chartreuse")),
    ("pink", ("pink", "fuchsia", "mauve", "rose", "bubblegum")),
    ("purple", ("purple", "violet", "lavender", "plum", "amethyst")),
    ("orange", ("orange", "peach", "coral", "apricot", "cinnamon")),
    ("brown", ("brown", "taupe", "chocolate", "bronze", "cappuccino")),
    ("black", ("black", "charcoal", "ebony")),
    ("white", ("white", "ivory", "cream")),
    ("grey", ("grey", "silver", "smokey", "slate")),
    ("multi", ("multi",)),
)

COLOR_FALLBACK = "unknown"

# Sizes removed from rows whose category is one of BRA_CATEGORIES (case-sensitive).
BRA_EXCLUDED_SIZES: tuple[str, ...] = (
    "xs", "s", "m", "l", "xl", "xxl", "xlarge", "6", "7", "8", "9", "10", "2", "4", "12",
    "a", "b", "c", "d", "dd", "ddd", "xsmall", "14", "xxsmall", "aaa", "bc",
)
BRA_CATEGORIES: tuple[str, ...] = ("Bras", "Bralette")

# Availability grading on the ratio rounded to hundredths.
SANCTION_BELOW = 0.3
WARNING_BELOW = 0.5
# Size group whose rows carry the listing's Warning or Sanction.
SANCTIONED_SEGMENT = "Extra Large"

# Review counts above this are implausible and become NULL.
MAX_REVIEW_COUNT = 1_000_000

# Brands by trimmed, lower-case spelling: (spelling, brand, sub-brand or '').
BRAND_ALIASES: tuple[tuple[str, str, str], ...] = (
    ("victoria's secret", "Victoria's Secret", ""),
    ("victoria's secret pink", "Victoria's Secret", "Pink"),
    ("us topshop", "Topshop", "Us Top Shop"),
    ("calvin klein", "Calvin Klein", ""),
    ("hanky panky", "Hanky Panky", ""),
    ("b.tempt'd by wacoal", "Wacoal", "b.tempt'd"),
    ("wacoal", "Wacoal", ""),
    ("vanity fair", "Vanity Fair", ""),
    ("calvin klein modern cotton", "Calvin Klein", "Modern Cotton"),
    ("calvin klein performance", "Calvin Klein", "Performance"),
    ("b.tempt'd", "Wacoal", "b.tempt'd"),
    ("nordstrom lingerie", "Nordstrom", ""),
    ("hankypanky", "Hanky Panky", ""),
    ("calvin-klein", "Calvin Klein", ""),
    ("b-temptd", "Wacoal", "b-temptd"),
    ("hanky-panky", "Hanky Panky", ""),
    ("victorias-secret", "Victoria's Secret", ""),
    ("s", "Wacoal", ""),
    ("ref=w_bl_sl_l_b_ap_web_2603426011?ie=utf8&node=2603426011&field-lbr_brands_browse-bin=wacoal", "Wacoal", ""),
    ("ref=w_bl_sl_l_ap_ap_web_2586685011?ie=utf8&node=2586685011&field-lbr_brands_browse-bin=calvin+klein", "Calvin Klein", ""),
    ("ref=w_bl_sl_l_b_ap_web_2586451011?ie=utf8&node=2586451011&field-lbr_brands_browse-bin=b.tempt%27d", "Wacoal", "b-temptd"),
    ("lucky-brand", "Lucky Brand", "Lucky-Brand"),
    ("aerie", "American Eagle", "Aerie"),
    ("aeo", "American Eagle", "Aeo"),
)
