"""Hand-made questionnaire and response files used by several tests (all invented)."""

from __future__ import annotations

import datetime as dt

T0 = dt.datetime(2024, 1, 5, 9, 30)

SURVEY = "s1"
NAME = "Travel"
DOC_PATH = "/landing/surveys/s1/surveyxml/s1_v2.xml"

DEFINITION_V2 = """<survey version="2" remerged="20240105_09:30">
  <radio label="Q-1"><title>Own a &lt;b&gt;bike&lt;/b&gt;?</title>
    <row label="r0" where="notdp">Skip</row>
    <row label="r1">Yes</row>
    <row label="r2" value="9" alt="No">Not at all</row>
    <row label="r3" open="1">Other</row>
  </radio>
  <block label="b1">
    <radio label="Q2"><title>Rate</title>
      <row label="r1">Price</row><col label="c1">Bad</col><col label="c2">Good</col></radio>
    <radio label="Q3" grouping="cols"><title>Best</title>
      <row label="r1">Bus</row><row label="r2">Tram</row><col label="c1">Speed</col></radio>
    <radio label="Q4"><title>Agree</title><col label="c1">Yes</col></radio>
    <select label="Q5"><title>Area</title><choice label="ch1" alt="N">North</choice></select>
    <select label="Q6"><title>Rank</title>
      <row label="r1">Cost</row><choice label="ch1" value="7">First</choice></select>
    <checkbox label="Q7"><title>Uses</title><row label="r1">Work</row></checkbox>
    <checkbox label="Q8"><title>When</title><row label="r1">Mon</row><col label="c1">AM</col></checkbox>
    <number label="Q9"><title>Trips</title><row label="r1">Week</row></number>
    <number label="Q10"><title>Spend</title><row label="r1">Bus</row><col label="c1">May</col></number>
    <textarea label="Q11"><title>Why <i>not</i>?</title></textarea>
    <float label="Q12" where="report"><title>Seconds</title></float>
    <text label="Q13"><title>Names</title><row label="r1">First</row></text>
    <loop label="l1">
      <checkbox label="L_[loopvar: label]"><title>Seen [loopvar: brand]</title>
        <row label="r1">TV</row><row label="r2" looprows="b">Web</row></checkbox>
      <looprow label="a"><loopvar name="brand">Alpha</loopvar></looprow>
      <looprow label="b"><loopvar name="brand">Beta</loopvar></looprow>
    </loop>
  </block>
</survey>"""


def definition_v10() -> str:
    """Version 10: version 2 with one edit for most change types."""
    x = DEFINITION_V2.replace('version="2"', 'version="10"')
    x = x.replace("</block>", '<checkbox label="Q14"><title>New</title><row label="r1">Any</row></checkbox></block>')
    x = x.replace('<float label="Q12" where="report"><title>Seconds</title></float>', "")
    x = x.replace("<title>Rate</title>", "<title>Score</title>")
    x = x.replace('<number label="Q9"><title>Trips</title><row label="r1">Week</row></number>',
                  '<checkbox label="Q9"><title>Trips</title><row label="r1">Week</row></checkbox>')
    x = x.replace('<textarea label="Q11"><title>Why <i>not</i>?</title></textarea>',
                  '<text label="Q11"><title>Why <i>not</i>?</title></text>')
    x = x.replace('<select label="Q5">', '<select label="Q5" cond="Q10.r1">')
    x = x.replace('<checkbox label="Q7"><title>Uses</title><row label="r1">Work</row></checkbox>',
                  '<checkbox label="Q7"><title>Uses</title><row label="r1">Work</row>'
                  '<row label="r2">Leisure</row></checkbox>')
    x = x.replace('<col label="c1">AM</col>', '<col label="c1" where="execute">AM</col>')
    x = x.replace('<row label="r2" value="9" alt="No">', '<row label="r2" value="8" alt="No">')
    x = x.replace('<col label="c1">Yes</col></radio>', '<col label="c1">Yes</col><col label="c2">No</col></radio>')
    return x


# Expected codebook of version 2: type, qlabel, label, row, col, title, values_value,
# values_title, values_label.
CODEBOOK_V2 = [
    ("radio", "Q-1", "Q1", None, None, "Own a bike?", "1", "Yes", "r1"),
    ("radio", "Q-1", "Q1", None, None, "Own a bike?", "9", "No", "r2"),
    ("radio", "Q-1", "Q1", None, None, "Own a bike?", "3", "Other", "r3"),
    ("text", "Q-1", "Q1r3oe", "r3", None, "Other - Own a bike?", None, None, None),
    ("radio", "Q2", "Q2r1", "r1", None, "Price - Rate", "1", "Bad", "c1"),
    ("radio", "Q2", "Q2r1", "r1", None, "Price - Rate", "2", "Good", "c2"),
    ("radio", "Q3", "Q3c1", None, "c1", "Speed - Best", "1", "Bus", "r1"),
    ("radio", "Q3", "Q3c1", None, "c1", "Speed - Best", "2", "Tram", "r2"),
    ("radio", "Q4", "Q4", None, None, "Agree", "1", "Yes", "c1"),
    ("select", "Q5", "Q5", None, None, "Area", "1", "North", "ch1"),
    ("select", "Q6", "Q6r1", "r1", None, "Cost - Rank", "7", "First", "ch1"),
    ("checkbox", "Q7", "Q7r1", "r1", None, "Work - Uses", None, None, None),
    ("checkbox", "Q8", "Q8r1c1", "r1", "c1", "AM - Mon - When", None, None, None),
    ("number", "Q9", "Q9r1", "r1", None, "Week - Trips", None, None, None),
    ("number", "Q10", "Q10r1c1", "r1", "c1", "May - Bus - Spend", None, None, None),
    ("textarea", "Q11", "Q11", None, None, "Why not?", None, None, None),
    ("float", "Q12", "Q12", None, None, "Seconds", None, None, None),
    ("checkbox", "L_a", "L_ar1", "r1", None, "TV - Seen Alpha", None, None, None),
    ("checkbox", "L_b", "L_br1", "r1", None, "TV - Seen Beta", None, None, None),
    ("checkbox", "L_b", "L_br2", "r2", None, "Web - Seen Beta", None, None, None),
]

# Response file of survey s1: an array written one object per line, leading and
# trailing commas, a null answer and a respondent with nothing answered.
RESPONSES = [
    "[",
    '{"uuid":"u1","markers":"20240105_09:30_v2,qualified","date":"01/06/2024 14:28","Q1":"9","Q2r1":"2",'
    '"Q11":"Too far"},',
    '{"uuid":"u2","markers":"qualified","date":"01/07/2024 08:05","Q1":"1","q7r1":"1","ZZ":"x"}',
    ',{"uuid":"u3","markers":null,"date":"12/07/2016 14:28","Q1":null}',
    "]",
]
RESPONSE_PATH = "/landing/surveys/s1/data/resp1.json"
