from __future__ import annotations

import os

from headway.__main__ import main
from headway.sources.tables import read_table

LINES = [
    # Made-up recording: a header, then vehicles 7 (fast, close) and 8 (slow) over four frames.
    "frame,id,x,y,width,height,xVelocity,yVelocity,xAcceleration,yAcceleration,frontSightDistance,"
    "backSightDistance,dhw,thw,ttc,precedingXVelocity,precedingId,followingId,leftPrecedingId,"
    "leftAlongsideId,leftFollowingId,rightPrecedingId,rightAlongsideId,rightFollowingId,laneId",
] + [
    f"{f},{vid},1.0,2.0,4.0,2.0,{v},0,0.5,0,10,10,20,1,{ttc},25,0,0,0,0,0,0,0,0,3"
    for vid, v, ttc in ((7, 30.0, 2.0), (8, 5.0, 40.0))
    for f in range(4)
]


def test_command_line_chain(spark, scratch):
    os.makedirs(f"{scratch}/csv")
    with open(f"{scratch}/csv/r1.csv", "w", encoding="utf-8") as f:
        f.write("\n".join(LINES) + "\n")
    tracks, summaries = f"{scratch}/t/tracks", f"{scratch}/t/summaries"
    assert main(["batch", "--input", f"{scratch}/csv", "--output-table", tracks,
                 "--output-table2", summaries]) == 0
    assert main(["publish", "--table", summaries, "--topic", f"{scratch}/topics/vehicle_data"]) == 0
    assert main(["risk-stream", "--input-topic", f"{scratch}/topics/vehicle_data",
                 "--output-topic", f"{scratch}/topics/risk", "--checkpoint", f"{scratch}/ck/risk",
                 "--once"]) == 0
    assert main(["alert-stream", "--input-topic", f"{scratch}/topics/risk",
                 "--output-table", f"{scratch}/t/alerts", "--risk-tolerance", "1",
                 "--checkpoint", f"{scratch}/ck/alerts", "--once"]) == 0
    alerts = [tuple(r) for r in read_table(spark, f"{scratch}/t/alerts").collect()]
    assert alerts == [("7", 15.0, 30.0, 2.0)]
    assert read_table(spark, tracks).count() == 8
