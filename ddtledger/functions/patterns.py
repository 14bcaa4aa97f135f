"""Delivery-note layout patterns, written in Java regex syntax for Spark.

The page text is NFC-normalised before matching.  The building blocks below pin down
the character classes so the meaning does not depend on Java defaults:

* ``W``   - a word character: any Unicode letter or number, or underscore.
* ``S``   - a whitespace character, line ends included.
* ``EOL`` - a line end, CRLF or bare LF.
* ``(?d)``- only LF ends a line, so ``.`` matches a carriage return but never crosses LF.
"""

from __future__ import annotations

W_CLASS = r"\p{L}\p{N}_"
S_CLASS = r"\s\x{1c}-\x{1f}\x{85}\p{Z}"
#: All characters of S_CLASS, for functions that take no pattern.
SPACES = ("\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
          "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
W = f"[{W_CLASS}]"
S = f"[{S_CLASS}]"
EOL = r"(?:\r\n|\n)"
NAME = f"[{W_CLASS}{S_CLASS}.&\\-'/]+"
TOWN = f"[{W_CLASS}{S_CLASS}'\\-]+"

# Header line: number (thousands dots allowed), two-character type, dd/MM/yyyy date.
HEADER = (r"(?d)Num\. D\.D\.T\. ([0-9.]+)/(" + W + r"{2}) Data D\.D\.T\. "
          r"([0-9]{2}/[0-9]{2}/[0-9]{4}) Pag")

# Destination block, delivery layout: company line, street line, optional postcode, town,
# province.
SITE_DELIVERY = (r"(?d)Luogo di consegna" + EOL + "(" + NAME + ")" + EOL + r".+" + EOL
                 + r"([0-9]{0,5}) ?(" + TOWN + r") \(?(" + W + r"{2})\)?" + EOL)

# Destination block, departure layout: company line, then a five-digit postcode and town.
SITE_DEPARTURE = (r"(?d)Luogo di partenza: .+" + EOL + "(" + NAME + ")" + EOL
                  + r"([0-9]{5}) (" + TOWN + r") \(?(" + W + r"{2})\)?" + EOL)

# Product line: unit L or KG, a dotted whole quantity with ',000', optionally after the
# 'Quantità Prezzo' heading.  Looking at the first character alone rules out most positions.
QUANTITY = (r"(?d)(?=[ Q])(Quantità Prezzo" + EOL + r".+)? (L|KG) ([0-9.]+),000" + S)

# Plate: exactly seven word characters on the line after the excise weight heading.
PLATE = r"(?d)Peso soggetto accisa" + EOL + "(" + W + r"{7})" + EOL

# Inbox file names: YYYY_MM_DDT_NNNN_NNNN.pdf, optionally followed by _Pnnn page suffixes.
FILE_NAME = r"^[0-9]{4}_[0-9]{2}_DDT_[0-9]{4}_[0-9]{4}(_P[0-9]{3})*\.pdf\z"

# A file claimed by a run that never finished: a valid name plus '.recording'.
CLAIMED_FILE_NAME = r"^[0-9]{4}_[0-9]{2}_DDT_[0-9]{4}_[0-9]{4}(_P[0-9]{3})*\.pdf\.recording\z"

# Two or more consecutive page suffixes of a resubmitted page's file name.
REPEATED_PAGE_SUFFIX = r"(_P[0-9]{3})(?:_P[0-9]{3})+"

# Failure reasons, in check order.
REASON_HEADER = "PATTERN_NUMERO_DATA"
REASON_SITE = "PATTERN_SEDE"
REASON_QUANTITY = "PATTERN_QUANTITA"
REASON_PLATE = "PATTERN_TARGA"
REASON_DUPLICATE = "QUERY_CHK_DUPLICATE"
