"""HTML and JSON readers on hand-written pages and bodies, odd markup included."""

import json
from ledgerline.sources.responses import decode_reviews, flatten_fields, rejection_reason

# Made-up listing page for the test: links, entities, footnote markers, an unclosed cell
# and a second table that must be ignored.
LISTING = """<html><body><p>intro</p><table><tr><th>Symbol</th><th>Security</th><th>SEC filings</th>
<th>GICS Sector</th><th>GICS Sub-Industry</th><th>Headquarters Location</th><th>Date first added</th>
<th>CIK</th><th>Founded</th></tr>
<tr><td><a href="x">AAA</a></td><td>Alder &amp; Sons<sup>[3]</sup></td><td>reports</td><td>Financials</td>
<td>Banks</td><td>Albany, New York</td><td>2001-02-03</td><td>0000000001</td><td>1901</td></tr>
<tr><td>NA<td>Northern Anchor<td>reports<td>Financials <td>Banks<td>  Town,  Region  <td><td>0000000002<td>1999 (1888)
</tr></table><table><tr><th>Date</th></tr><tr><td>2022-01-01</td></tr></table></body></html>"""

# Made-up review page: several classes on the parent, an ad outside any review,
# a missing field, an unclosed list item and a <br> inside a field.
REVIEWS = """<html><body><div class="ad"><span class="ratingNumber">9.9</span></div><ol>
<li><div class="card gdReview x"><span class="authorInfo middle">5 Apr 2022 - Analyst</span>
<span class="ratingNumber">4.0</span><span data-test="pros">good &amp; <b>calm</b><br>team</span>
<span data-test="cons">none</span></div>
<li><div class="gdReview"><span class="authorInfo">Apr 6, 2022</span><span data-test="pros">ok</span></div>
</ol><div class="gdReview"></div></body></html>"""


def _responses(spark):
    # Made-up service responses: nested objects, an empty object, an empty list, an error body,
    # truncated JSON and a review without 'cons'.
    good = {"id": "r1", "result": {"reviews": [{"author_info": "5 Apr 2022 - A", "rating": "4.0", "pros": "p",
                                                 "cons": "c"}, {"author_info": None, "rating": 5, "pros": "x"}],
                                   "page": {"number": 1, "source": {"url": "u", "proxy": {}}}},
            "cost": 0.002, "elapsed": 1.5}
    empty = {"id": "r2", "result": {"reviews": [], "page": {"number": 2, "source": {"url": "v", "proxy": {}}}}}
    error = {"error": "Insufficient credits", "code": 402}
    rows = [(1, "AAA", 1, json.dumps(good)), (2, "AAA", 2, json.dumps(empty)), (3, "BBB", 1, json.dumps(error)),
            (4, "BBB", 2, '{"id": "r4", "result": {"reviews": [{"author_info": "x"'),
            (5, "CCC", 1, json.dumps(good) + " and more"), (6, "CCC", 2, None), (7, "CCC", 3, "")]
    return spark.createDataFrame(rows, "response_id long, ticker string, page_no int, body string")


def test_decode_reviews(spark):
    rows = sorted(decode_reviews(_responses(spark)).collect(), key=lambda r: r.record_pos)
    assert [(r.ticker, r.page_no, r.record_pos) for r in rows] == [("AAA", 1, 0), ("AAA", 1, 1)]
    assert (rows[0].author_info, rows[0].rating, rows[0].pros, rows[0].cons) == ("5 Apr 2022 - A", "4.0", "p", "c")
    assert (rows[1].author_info, rows[1].rating, rows[1].cons) == (None, "5", None)


def test_response_status_and_flatten(spark):
    status = {r.response_id: r.reason for r in _responses(spark).withColumn("reason", rejection_reason()).collect()}
    assert status == {1: None, 2: None, 3: "no_result"} | dict.fromkeys([4, 5, 6, 7], "malformed")
    flat = {r.response_id: r for r in flatten_fields(_responses(spark)).collect()}
    assert set(flat) == {1, 2, 3}
    assert flat[1].id == "r1" and flat[1].result__page__number == "1" and flat[1].cost == "0.002"
    assert flat[1].result__page__source__url == "u" and flat[1].error is None
    assert json.loads(flat[1].result__reviews)[0]["pros"] == "p"
    assert flat[3].error == "Insufficient credits" and flat[3].code == "402" and flat[3].id is None


def test_numbers_stay_as_spelt(spark):
    # A made-up response whose texts hold quotes and numbers too.
    body = r'{"id": "7 \"8.50\", 9.0", "cost": 0.0020, "elapsed": 1E-5, "code": -3, "result": {"reviews": [{"rating": 4.50, "pros": "a: 1.0"}]}}'
    responses = spark.createDataFrame([(1, "AAA", 1, body)], "response_id long, ticker string, page_no int, body string")
    flat, review = flatten_fields(responses).first(), decode_reviews(responses).first()
    assert (flat.id, flat.cost, flat.elapsed, flat.code) == ('7 "8.50", 9.0', "0.0020", "1E-5", "-3")
    assert flat.result__reviews == '[{"rating":4.50,"pros":"a: 1.0"}]' and (review.rating, review.pros) == ("4.50", "a: 1.0")
