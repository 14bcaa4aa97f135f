"""Plain-Python models of the library's rules, used as independent expectations.

They process pages one at a time, in order, exactly as the rules are stated, with
Python's own regex dialect and the standard library's sequence matcher.
"""

from __future__ import annotations

import datetime as dt
import difflib
import re
import unicodedata

# The same rules written with Python's own regex dialect, used as the model.
EOL = r"(?:\r\n|\n)"
HEADER = r"Num\. D\.D\.T\. ([\d.]+)/(\w{2}) Data D\.D\.T\. (\d{2}/\d{2}/\d{4}) Pag"
SITE_A = (r"Luogo di consegna" + EOL + r"([\w\s.&\-'/]+)" + EOL + r".+" + EOL
          + r"(\d{0,5}) ?([\w\s'\-]+) \(?(\w{2})\)?" + EOL)
SITE_B = (r"Luogo di partenza: .+" + EOL + r"([\w\s.&\-'/]+)" + EOL
          + r"(\d{5}) ([\w\s'\-]+) \(?(\w{2})\)?" + EOL)
QTY = r"(Quantità Prezzo" + EOL + r".+)? (L|KG) ([\d.]+),000\s"
PLATE = r"Peso soggetto accisa" + EOL + r"(\w{7})" + EOL


def to_int(digits):
    value = int(digits.replace(".", "") or "0")
    return value if 1 <= value <= 2147483647 else None


def to_date(text):
    try:
        return dt.datetime.strptime(text, "%d/%m/%Y").date()
    except ValueError:
        return None


def model(text):
    t = unicodedata.normalize("NFC", text)
    row = dict(doc_number=None, doc_type=None, doc_date=None, company=None, site=None,
               quantity=None, unit=None, plate=None)
    m = re.search(HEADER, t)
    if m:
        row.update(doc_number=to_int(m.group(1)), doc_type=m.group(2).upper(),
                   doc_date=to_date(m.group(3)))
    m = re.search(SITE_A, t) or re.search(SITE_B, t)
    if m:
        company, site = m.group(1).upper().strip(), m.group(3).upper().strip()
        if len(company) <= 255 and len(site) <= 255:
            row.update(company=company, site=site)
    m = re.search(QTY, t)
    if m:
        row.update(quantity=to_int(m.group(3)), unit=m.group(2))
    m = re.search(PLATE, t)
    if m:
        row.update(plate=m.group(1).upper())
    if row["doc_number"] is None or row["doc_type"] is None or row["doc_date"] is None:
        reason = "PATTERN_NUMERO_DATA"
    elif row["company"] is None:
        reason = "PATTERN_SEDE"
    elif row["quantity"] is None:
        reason = "PATTERN_QUANTITA"
    elif row["plate"] is None:
        reason = "PATTERN_TARGA"
    else:
        reason = None
    row["reason"] = reason
    return row


COLS = ["doc_number", "doc_type", "doc_date", "company", "site", "quantity", "unit",
        "plate", "reason"]




FILE_NAME = re.compile(r"\d{4}_\d{2}_DDT_\d{4}_\d{4}(_P\d{3})*\.pdf")
BUSINESS = ["doc_number", "doc_type", "doc_date", "company", "site", "quantity",
            "delivery_date", "plate"]


def ratio(known, observed):
    return difflib.SequenceMatcher(None, known, observed, autojunk=False).ratio()


def correct(plate, fleet):
    """(plate, matched) after correction against fleet [(plate, priority)]."""
    if plate is None:
        return None, None
    plates = {p for p, _ in fleet}
    if plate in plates:
        return plate, True
    if not fleet:
        return plate, False
    best = max(fleet, key=lambda f: (ratio(f[0], plate), -f[1]))
    score = ratio(best[0], plate)
    return (best[0], True) if score > 0.5 else (plate, False)


def none(v):
    return "None" if v is None else (v.isoformat() if isinstance(v, dt.date) else str(v))


def discard_text(page, source, reason, n, t, d):
    return (f"Page {page} of doc {source} discarded for error on {reason} "
            f"[numero: {none(n)}, genere: {none(t)}, data: {none(d)}]")


def between(text, left, right):
    i = text.find(left)
    if i < 0:
        return None
    j = text.find(right, i + len(left))
    return None if j < 0 else text[i + len(left):j]


def to_int_or_none(s):
    try:
        return int(s)
    except (TypeError, ValueError):
        return None


def parse_discard(text):
    n = between(text, "[numero: ", ", genere: ")
    d = between(text, ", data: ", "]")
    try:
        date = dt.date.fromisoformat(d) if d not in (None, "None") else None
    except ValueError:
        date = None
    return (None if n == "None" else to_int_or_none(n)), date


def parse_gap(text):
    n = between(text, "doc number ", " of year ")
    i = text.find(" of year ")
    y = text[i + len(" of year "):] if i >= 0 else None
    return to_int_or_none(None if n == "None" else n), to_int_or_none(None if y == "None" else y)


def rows_of(df):
    if isinstance(df, list):
        return [dict(r) for r in df]
    return [{k: (None if v is None or v != v else v) for k, v in r.items()}
            for r in df.to_dict("records")]


def conflict(record, source, page, key, stored):
    """blockers, identical, differing of a rejected record."""
    fields = ["doc_number", "doc_type", "doc_date", "company", "site", "quantity", "plate"]
    rows = [r for r in stored if (r["source"], r["page"]) == (source, page)
            or (r["doc_number"], r["doc_type"], r["doc_date"].year) == key]
    return (len(rows), any(all(r[f] == record[f] for f in fields) for r in rows),
            tuple(f for f in fields if all(r[f] != record[f] for r in rows)))


def recording_pass(tables, run_start):
    """Process the inbox page by page, in arrival order, against the stored state."""
    inbox = sorted(rows_of(tables["inbox_files"]), key=lambda r: (r["modification_time"], r["path"]))
    deliveries = rows_of(tables["deliveries"])
    quarantine = rows_of(tables["quarantine"])
    issues = rows_of(tables["issues"])
    fleet = sorted(((r["plate"], r["priority"]) for r in rows_of(tables["fleet"])),
                   key=lambda f: f[1])
    prov = {(d["source"], d["page"]) for d in deliveries if d["source"] is not None
            and d["page"] is not None}
    biz = {(d["doc_number"], d["doc_type"], d["doc_date"].year) for d in deliveries}
    open_q = {}
    for q in sorted(quarantine, key=lambda q: q["id"]):
        if q["is_open"]:
            open_q.setdefault(q["source"], q)
    out, ledger, raised, closed_q = [], [], [], set()
    summary, rejected, refs, held, conflicts = {}, [], {}, [], []
    for f in inbox:
        source = f["path"].rsplit("/", 1)[-1]
        if not FILE_NAME.fullmatch(source):
            continue
        summary[f["path"]] = [source, 0, 0]
        if not f["content"]:
            continue
        text = bytes(f["content"]).decode("utf-8", errors="replace")
        for page, page_text in enumerate(text.split("\f"), start=1):
            row = model(page_text)
            plate, matched = correct(row["plate"], fleet)
            if matched is False:
                raised.append(("WARNING", f"Had similarity crash for {row['plate'].upper()} on "
                               f"page {page} of doc {source}", f["path"], page))
            lineage = re.sub(r"(_P\d{3})(?:_P\d{3})+", r"\1", source)
            record = None
            if row["reason"]:
                q = open_q.get(lineage)
                if q is None:
                    outcome, reason = "quarantined", row["reason"]
                elif any(q[c] is None for c in BUSINESS):
                    outcome, reason = "pending", row["reason"]
                else:
                    record, origin = {c: q[c] for c in BUSINESS + ["driver"]}, q["id"]
            else:
                record = {c: row[c] for c in ["doc_number", "doc_type", "doc_date", "company",
                                              "site", "quantity"]}
                record.update(delivery_date=row["doc_date"], plate=plate, driver=None)
                origin = None
            if record is not None:
                key = (record["doc_number"], record["doc_type"], record["doc_date"].year)
                if (source, page) in prov or key in biz:
                    outcome, reason = "duplicate", "QUERY_CHK_DUPLICATE"
                    conflicts.append((f["path"], page, *conflict(record, source, page, key,
                                                                 deliveries + ledger)))
                else:
                    outcome = "accepted" if origin is None else "repaired"
                    reason = None
                    prov.add((source, page))
                    biz.add(key)
                    ledger.append({**record, "source": source, "page": page,
                                   "recorded_at": run_start})
                    if origin is not None:
                        closed_q.add(origin)
                    else:
                        closed_q.update(q2["id"] for q2 in quarantine
                                        if q2["is_open"] and q2["source"] == lineage)
            if outcome == "quarantined":
                held.append(dict(source=f"{source.split('.')[0]}_P{page:03d}.pdf",
                                 doc_number=row["doc_number"], doc_type=row["doc_type"],
                                 doc_date=row["doc_date"], company=row["company"],
                                 site=row["site"], quantity=row["quantity"],
                                 delivery_date=row["doc_date"], plate=plate, driver=None,
                                 is_open=True))
            if outcome in ("quarantined", "duplicate"):
                values = record if outcome == "duplicate" else row
                raised.append(("DISCARD", discard_text(page, source, reason, values["doc_number"],
                                                       values["doc_type"], values["doc_date"]),
                               f["path"], page))
            out.append((f["path"], source, page, outcome, reason))
            summary[f["path"]][1] += 1
            if outcome in ("quarantined", "duplicate"):
                summary[f["path"]][2] += 1
                name = f"{source.split('.')[0]}_P{page:03d}.pdf"
                rejected.append((f["path"], page, name, page_text, reason))
            if row["reason"] and open_q.get(lineage) is not None:
                refs.setdefault(open_q[lineage]["id"], []).append(outcome)
            elif not row["reason"]:
                state = "repaired" if outcome == "accepted" else "duplicate"
                for q2 in quarantine:
                    if q2["is_open"] and q2["source"] == lineage:
                        refs.setdefault(q2["id"], []).append(state)
    # State after the run: closures, then the gap audit on the updated tables.
    closed_issues = {q["issue_id"] for q in quarantine if q["id"] in closed_q}
    added_keys = {(r["doc_number"], r["doc_date"].year) for r in ledger}
    for i in issues:
        if i["kind"] == "GAP" and i["is_open"] and parse_gap(i["text"]) in added_keys:
            closed_issues.add(i["id"])
    open_after = [i for i in issues if i["is_open"] and i["id"] not in closed_issues]
    discards = {parse_discard(i["text"]) for i in open_after if i["kind"] == "DISCARD"}
    discards |= {parse_discard(t) for k, t, _, _ in raised if k == "DISCARD"}
    explained = {(n, d.year) for n, d in discards if n is not None and d is not None}
    reported = {parse_gap(i["text"]) for i in open_after if i["kind"] == "GAP"}
    numbers = {}
    for r in deliveries + ledger:
        numbers.setdefault(r["doc_date"].year, set()).add(r["doc_number"])
    gaps = []
    for year, present in numbers.items():
        for n in range(min(present), max(present) + 1):
            if n not in present and (n, year) not in explained and (n, year) not in reported:
                gaps.append(("GAP", f"Found gap for doc number {n} of year {year}", n, year))
    resolution = []
    for q in quarantine:
        if not q["is_open"]:
            continue
        seen = refs.get(q["id"], [])
        state = next((s for s in ("repaired", "duplicate", "pending") if s in seen), "waiting")
        resolution.append((q["id"], q["source"], state))
    return {"outcomes": out, "ledger": ledger, "raised": raised, "gaps": gaps,
            "closed_quarantine": closed_q, "closed_issues": closed_issues,
            "summary": [(p, *v) for p, v in summary.items()], "rejected": rejected,
            "resolution": resolution, "held": held, "conflicts": conflicts}


def recording_drops(tables, drops):
    """Drop after drop, each a recording pass on the state the earlier drops left:
    ``drops`` is a list of (inbox rows, run start).  Returns every page's outcome."""
    deliveries = rows_of(tables["deliveries"])
    issues = rows_of(tables["issues"])
    quarantine = rows_of(tables["quarantine"])
    outcomes = []
    for inbox_rows, run_start in drops:
        result = recording_pass({"inbox_files": inbox_rows, "deliveries": deliveries,
                                 "issues": issues, "quarantine": quarantine,
                                 "fleet": tables["fleet"]}, run_start)
        outcomes += result["outcomes"]
        deliveries = deliveries + result["ledger"]
        next_issue = max([i["id"] for i in issues] + [0]) + 1
        closed = result["closed_issues"]
        issues = [dict(i, is_open=i["is_open"] and i["id"] not in closed) for i in issues]
        for kind, text, *_ in result["raised"] + result["gaps"]:
            issues.append(dict(id=next_issue, kind=kind, text=text, is_open=True))
            next_issue += 1
        next_row = max([q["id"] for q in quarantine] + [0]) + 1
        quarantine = [dict(q, is_open=q["is_open"] and q["id"] not in result["closed_quarantine"])
                      for q in quarantine]
        for row in result["held"]:
            quarantine.append(dict(row, id=next_row, issue_id=None))
            next_row += 1
    return outcomes
