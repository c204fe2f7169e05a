"""Archives read back, on pages made up for the tests."""

import hashlib

from roomrate.llm import warc

LONG = "é" * 600


def test_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ b", LONG), (2, None, LONG), (3, "http://c", LONG), (3, "http://c", LONG),
             (4, "http://d", "WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n"), (5, "http://e", None),
             (6, "http://f", "short"), (7, "http://g", "short")]
    path = f"file://{tmp_path}/warc"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = warc.captures(warc.read_records(spark, path)).collect()
    assert len(found) == len(pages)
    seen = []
    for c in found:
        fields, r = c.metadata.fields, c.response
        seen.append((int(fields["page"]), r.record_type, r.payload_bytes, r.payload_digest,
                     fields.get("same-payload-as"), bytes(r.payload)))
        assert c.request.concurrent_to == c.metadata.concurrent_to == r.record_id == c.capture_id
    want = []
    for page, _, html in pages:
        body = (html or "").encode()
        again = html == LONG and page != 3
        want.append((page, "revisit" if again else "response", len(body), hashlib.sha1(body).hexdigest(),
                     "3" if again else None, b"" if again else body))
    assert sorted(seen) == sorted(want)
