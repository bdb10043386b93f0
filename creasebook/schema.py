"""Declared types of the match documents.

Every JSON document is read against these schemas, never inferred: inference
would turn team names (the keys of ``info.players``) into struct fields and
would need a full extra pass over the archive.
"""

from __future__ import annotations

META = "struct<created:string,data_version:string,revision:bigint>"

EVENT = "struct<name:string,stage:string,match_number:string,group:string>"

OFFICIALS = (
    "struct<reserve_umpires:array<string>,tv_umpires:array<string>,"
    "umpires:array<string>,match_referees:array<string>>"
)

OUTCOME = (
    "struct<method:string,result:string,by:map<string,int>,bowl_out:string,"
    "eliminator:string,winner:string>"
)

TOSS = "struct<decision:string,winner:string>"

INFO = (
    "struct<balls_per_over:int,city:string,dates:array<string>,"
    f"event:{EVENT},gender:string,match_type:string,match_type_number:string,"
    f"officials:{OFFICIALS},outcome:{OUTCOME},overs:int,"
    "player_of_match:array<string>,players:map<string,array<string>>,"
    "registry:map<string,map<string,string>>,season:string,team_type:string,"
    f"teams:array<string>,toss:{TOSS},venue:string>"
)

# The wickets array stays JSON text: it is stored as text in the fact table and
# keeps every key of the source (fielder substitutes included).
DELIVERY = (
    "struct<batter:string,bowler:string,non_striker:string,"
    "runs:struct<batter:int,extras:int,total:int>,"
    "extras:struct<legbyes:int,noballs:int,wides:int>,wickets:string>"
)

INNINGS = f"array<struct<team:string,overs:array<struct<over:int,deliveries:array<{DELIVERY}>>>>>"

WICKETS = "array<struct<kind:string,player_out:string,fielders:array<struct<name:string>>>>"

# A document with its sections typed, for the analytics.
TYPED_DOCUMENT = f"meta {META}, info {INFO}, innings {INNINGS}"

# A document with info and innings kept as JSON text, for the raw tables.
RAW_DOCUMENT = f"meta {META}, info string, innings string"

# The columns of the flat delivery fact table, in order.
DELIVERY_COLUMNS = [
    "id", "meta_date", "team", "innings_no", "over_no", "ball", "batter", "bowler",
    "non_striker", "batter_runs", "extras", "total", "wickets", "wickets_kind",
    "wickets_player_out", "legbyes", "noballs", "wides", "fielders",
]
