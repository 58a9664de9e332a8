"""A small hand-made on-time data set; every row is invented for the tests.

Lines cover sentinels, bad rows, the hour wrap, the 1998 and age-20
boundaries, unmatched keys and ties.
"""

FLIGHTS_CSV = """\
Year,Month,DayofMonth,DayOfWeek,DepTime,CRSDepTime,ArrTime,CRSArrTime,UniqueCarrier,FlightNum,TailNum,ActualElapsedTime,CRSElapsedTime,AirTime,ArrDelay,DepDelay,Origin,Dest,Distance,TaxiIn,TaxiOut,Cancelled,CancellationCode,Diverted,CarrierDelay,WeatherDelay,NASDelay,SecurityDelay,LateAircraftDelay
1997,1,0,1,5,0,0,0,AA,0,N1,0,0,0,10,10,ORD,ATL,0,0,0,0,,0,NA,NA,NA,NA,NA
1998,1,0,1,2400,0,0,0,AA,0,N1,0,0,0,30,20,ORD,ATL,0,0,0,0,,0,20,10,0,0,0
1998,2,0,2,2530,0,0,0,UA,0,N2,0,0,0,-6,-4,MDW,ATL,0,0,0,0,,0,0,0,0,0,0
2005,2,0,3,930,0,0,0,UA,0,N3,0,0,0,60,50,MDW,DEN,0,0,0,0,,0,45,15,0,0,0
2005,9,0,5,1745,0,0,0,AA,0,N4,0,0,0,40,30,ORD,XXX,0,0,0,0,,0,10,5,0,0,0
2005,12,0,5,1710,0,0,0,DL,0,,0,0,0,25,30,BTR,ORD,0,0,0,0,,0,5,20,0,0,0
2005,12,0,7,NA,0,0,0,DL,0,N2,0,0,0,NA,NA,DEN,ORD,0,0,0,1,,0,NA,NA,0,0,0
2005,NA,0,6,1200,0,0,0,NA,0,N9,0,0,0,7,2,NA,ATL,0,0,0,0,,0,7,0,0,0,0
Year,Month,DayofMonth,DayOfWeek,DepTime,CRSDepTime,ArrTime,CRSArrTime,UniqueCarrier,FlightNum,TailNum,ActualElapsedTime,CRSElapsedTime,AirTime,ArrDelay,DepDelay,Origin,Dest,Distance,TaxiIn,TaxiOut,Cancelled,CancellationCode,Diverted,CarrierDelay,WeatherDelay,NASDelay,SecurityDelay,LateAircraftDelay
2005,3,1,4,800
2005,3,0,4,800,0,0,0,WN,0,N1,0,0,0,99,99,DEN,ATL,0,0,0,0,,0,99,99,0,0,
"""

PLANES_CSV = """\
tailnum,type,manufacturer,issue_date,model,status,aircraft_type,engine_type,year
N1,x,x,x,x,x,x,x,1977
N2,x,x,x,x,x,x,x,2000
N2,x,x,x,x,x,x,x,2000
N3,x,x,x,x,x,x,x,None
N4,x,x,x,x,x,x,x,0000
N5
NA,x,x,x,x,x,x,x,1990
"""

AIRPORTS_CSV = """\
"iata","airport","city","state","country","lat","long"
"ORD","North Field","Chicago","IL","USA",0,0
"MDW","South Field","Chicago","IL","USA",0,0
"ATL","Main Field","Atlanta","GA","USA",0,0
"BTR","Metro Field, East","Baton Rouge","LA","USA",0,0
"SLC","Lake Field","Salt Lake City","UT","USA",0,0
"DEN","High Field",NA,"CO","USA",0,0
"""


def write_fixture(folder: str) -> dict[str, str]:
    paths = {}
    for name, text in (("flights", FLIGHTS_CSV), ("planes", PLANES_CSV), ("airports", AIRPORTS_CSV)):
        path = f"{folder}/{name}.csv"
        with open(path, "w") as fh:
            fh.write(text)
        paths[name] = path
    return paths
