"""Code lists and business constants of the back office.

These values must match the business rules exactly; they are data, kept
together here in their natural order.
"""

from __future__ import annotations

import datetime as dt

# Country aliases: English name -> names seen in orders and documents
# (compared trimmed and lower-cased). Anything else passes through unchanged.
COUNTRY_ALIASES = {
    "Italy": ["italia", "italy"],
    "Germany": ["germania", "deutschland", "germany"],
    "France": ["francia", "france"],
    "Spain": ["spagna", "españa", "espana", "spain"],
    "Austria": ["austria", "österreich"],
    "Belgium": ["belgio", "belgium"],
    "Netherlands": ["paesi bassi", "netherlands"],
    "Switzerland": ["svizzera", "switzerland"],
    "Denmark": ["danimarca", "denmark"],
    "Portugal": ["portogallo", "portugal"],
}

# VAT factor per normalized country; any other country, blank or null: 1.21.
VAT_FACTORS = {
    "Italy": 1.22,
    "France": 1.20,
    "Austria": 1.20,
    "Germany": 1.19,
    "Spain": 1.21,
    "Belgium": 1.21,
    "Netherlands": 1.21,
    "Switzerland": 1.081,
    "Denmark": 1.25,
}
DEFAULT_VAT_FACTOR = 1.21

# Payment method families: family -> method names (trimmed, lower-cased).
PAYMENT_FAMILIES = {
    "card": ["carta di credito", "carta", "online - carta", "online - wallet digitale"],
    "paylater": ["paga dopo", "online - paga in 3 rate"],
    "wallet": ["portafoglio elettronico"],
    "bank": ["bonifico", "bonifico bancario", "online - bonifico", "bonifico anticipato"],
}

# Ad markets and the delivery country each one serves.
MARKET_COUNTRIES = {"IT": "Italy", "DE": "Germany", "FR": "France", "ES": "Spain", "AT": "Austria"}
MARKETS = list(MARKET_COUNTRIES)
# Markets whose ad item key is the SKU; the others use storefront ids.
SKU_KEYED_MARKETS = ["IT", "ES"]
MAIN_COUNTRIES = list(MARKET_COUNTRIES.values())

# Channel and document codes.
SITE_CHANNEL_ID = 2
MANUAL_CHANNEL_ID = 1
DEBIT_DOC_TYPES = [1, 3]      # invoice, receipt
CREDIT_DOC_TYPES = [2, 4]     # credit note, receipt reversal
VOID_DOC_STATES = ["00", "80"]  # cancelled or provisional
VAT_CHECK_STATE = "20"
REVERSE_CHARGE_TAX_CLASS = 7

# Shop web hosts and the help-site marker.
SHOP_HOST = "www.shop.example"
SUPPORT_HOST_MARKER = "support"
CUSTOMER_CARE_TITLE = "customer care"

# Italian public holidays used for delivery deadlines.
DEFAULT_HOLIDAYS = [
    dt.date(2025, 11, 1), dt.date(2025, 12, 8), dt.date(2025, 12, 25), dt.date(2025, 12, 26),
    dt.date(2026, 1, 1), dt.date(2026, 1, 6), dt.date(2026, 4, 6), dt.date(2026, 4, 25),
    dt.date(2026, 5, 1), dt.date(2026, 6, 2),
]

# After-sales case states that count as an open case of a known kind.
OPEN_POST_SALES_STATES = ["02", "03", "05", "06", "07", "08", "09", "10", "11"]

# Default reporting day of the data set's period.
DEFAULT_DAY = dt.date(2026, 4, 30)

# Customs tariff rules on the upper-cased product text, first hit wins.
# Each rule: (8-digit code, additional-unit flag, keyword groups); every group
# must have at least one keyword in the text. Anything else gets the default.
CUSTOMS_RULES = [
    ("66011000", 1, [["OMBRELLONE", "OMBRELLO"]]),
    ("94036010", 0, [["TAVOLO", "MOBILE", "PANCA", "SEDIA", "LIBRERIA", "SCAFFALE"],
                     ["LEGNO", "ACACIA", "NOCE", "ROVERE", "PINO", "BAMBU", "TEAK"]]),
    ("94017900", 0, [["LETTINO", "SDRAIO", "SPIAGGINA", "DONDOLO", "BASCULA", "PIEGHEVOLE"]]),
    ("63062200", 0, [["GAZEBO", "TENDA"]]),
    ("73211190", 0, [["BARBECUE", "GRIGLIA", "PIASTRA", "FORNO"]]),
    ("94049090", 0, [["CUSCINO", "MATERASSO"]]),
    ("44219999", 0, [["FIORIERA", "GRIGLIA", "CANCELLO", "RECINTO", "PANNELLO"], ["LEGNO"]]),
    ("68029990", 0, [["BASE"], ["KG", "MARMO", "GRANITO", "CEMENTO"]]),
    ("94037000", 0, [["POLIPROPILENE", "RESINA"]]),
]
DEFAULT_CUSTOMS_CODE = "94032080"
# Names shorter than this are completed with the product description.
SHORT_NAME_CHARS = 15

# Generic e-waste categories on the lower-cased name, first hit wins.
# Each rule: (category, size condition, keywords); size condition True means
# the longest side must exceed LARGE_SIDE_M, False that it must not, None any.
WEEE_RULES = [
    (1, None, ["climatizzatore", "condizionatore", "pompa di calore", "deumidificatore", "clima", "fancoil"]),
    (2, True, ["lampada", "lampadario", "applique", "plafoniera", "faretto", "illuminazione", "lanterna"]),
    (3, True, ["stufa", "radiatore", "caldaia", "forno", "lavatrice", "asciugatrice", "lavastoviglie",
               "frigorifero", "congelatore", "cucina"]),
    (4, False, ["asciugacapelli", "rasoio", "epilatore", "tagliacapelli", "piastra", "spazzolino",
                "massaggiatore", "manicure", "pedicure"]),
    (5, False, ["frullatore", "friggitrice", "mixer", "tostapane", "bollitore", "macchina caffè",
                "ferro da stiro", "aspirapolvere", "centrifuga", "microonde", "sandwich", "waffle", "griglia",
                "frusta", "stufetta"]),
    (6, None, ["lithium", "li-ion", "li-po", "power bank", "batteria portatile", "accumulatore"]),
]
LARGE_SIDE_M = 0.5

# Order states excluded from e-waste sales.
WEEE_EXCLUDED_ORDER_STATES = ["09"]

# National e-waste schemes, on the lower-cased name. Accessories, and furniture
# without a powered part, are out of scope.
WEEE_ACCESSORIES = ["pedana", "parascintille", "portalegna", "supporto", "palo", "staffa", "kit installazione",
                    "cornice", "sassi", "legnetti", "pentola", "padella", "tegame", "casseruola",
                    "batteria di pentole", "copri", "copertura", "custodia", "telo", "ricambio", "filtro"]
WEEE_FURNITURE = ["sedia", "sedie", "sgabello", "sgabelli", "tavolo", "tavoli", "mobile", "credenza", "madia",
                  "poltrona", "divano", "letto", "materasso", "armadio", "scrivania", "mensola", "coperchio",
                  "postazione", "comodino"]
WEEE_POWERED_PARTS = ["ventola", "aspiratore", "led", "elettrica", "massaggi"]
# Furniture that counts as a device when one of the features follows in its name, or with "led" anywhere.
WEEE_DEVICE_FURNITURE = ["poltrona", "sedia", "mobile", "postazione", "comodino"]
WEEE_DEVICE_FEATURES = ["elettrica", "massaggi", "wireless usb", "caricatore wireless"]
WEEE_LED_CARRIERS = WEEE_DEVICE_FURNITURE + ["valigetta"]
# Weight above which a product without recorded sides counts as large.
LARGE_WEIGHT_G = 10000

_GENERIC = {category: words for category, _, words in WEEE_RULES}
# Product kinds: (any of these words, none of these words).
WEEE_KINDS = {
    "cold": (_GENERIC[1], []),
    "screen": (["televisore", "monitor", "schermo"], ["mobile"]),
    "lamp": (["lampada", "applique", "plafoniera", "faretto", "illuminazione", "lanterna", "luce", "luci solari"],
             ["specchio", "mobile", "ombrellone", "valigetta", "trolley", "postazione", "comodino"]),
    "care": (_GENERIC[4] + ["fornetto", "lampada uv", "aspiratore unghie"], []),
    "device": ([w for w in _GENERIC[3] + _GENERIC[5] if w not in ("cucina", "frusta")]
               + ["piano cottura", "cucina a gas", "cucina elettrica", "frusta elettrica", "idromassaggio",
                  "doccia solare", "lampada", "luce"], []),
}
# Portable batteries need a word of each list.
WEEE_BATTERIES = ["power bank", "batteria portatile", "accumulatore"]
WEEE_LITHIUM = ["litio", "lithium", "li-ion", "li-po"]
# Per country, first hit wins: (kind, category when large, category when small); None: no hit at that size.
WEEE_NATIONAL_SCHEMES = {
    "DE": [("cold", 1, 1), ("screen", 2, 2), ("lamp", 3, 3), ("lithium", 6, 6), ("care", 4, 5), ("device", 4, 5)],
    "IT": [("cold", 1, 1), ("lamp", 2, None), ("care", 3, 4), ("lithium", 6, 6), ("device", 3, 5)],
    "ES": [("cold", 1, 1), ("lamp", 3, None), ("care", 4, 5), ("lithium", 6, 6), ("device", 4, 5)],
}
# The scheme that a country's declaration follows, and the names of its categories.
WEEE_SCHEME_OF = {"Germany": "DE", "Italy": "IT", "Spain": "ES"}
_EU_CATEGORIES = {
    1: "Temperature exchange equipment", 2: "Screens and monitors", 3: "Lamps", 4: "Large equipment > 50 cm",
    5: "Small equipment < 50 cm", 6: "Portable lithium accumulators",
}
WEEE_CATEGORY_NAMES = {
    "DE": _EU_CATEGORIES,
    "IT": {
        1: "Air-conditioners, heat pumps, dehumidifiers",
        2: "Large lighting equipment > 50 cm",
        3: "Electric stoves, heating and other large equipment > 50 cm",
        4: "Body-care appliances < 50 cm",
        5: "Electric stoves, fryers, blenders and other small equipment < 50 cm",
        6: "Portable lithium accumulators",
    },
    "ES": _EU_CATEGORIES,
}
