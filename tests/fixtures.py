"""Hand-made trip files; every row here is invented for the tests."""

from tripflow.schemas import TRIP_HEADER

# A tie, a midnight crossing, a zero-padded date and fractions that differ only
# before truncation.
CLEAN_LINES = [
    TRIP_HEADER,
    "1,300,3/1/2021 8:00,Alder,1,3/1/2021 8:05,Birch,2,9,Subscriber,01234",
    "2,300,3/1/2021 9:00,Birch,2,3/1/2021 9:05,Alder,1,9,Customer,",
    "3,600,3/1/2021 23:55,Alder,1,3/2/2021 0:05,Cedar,3,10,Subscriber,94107",
    "4,120,03/01/2021 10:00,Cedar,3,03/01/2021 10:02,Alder,1,11,Customer,nil",
    "5,90.75,3/2/2021 7:00,Alder,1,3/2/2021 7:01,Birch,2,9,Subscriber,94107",
    "6,90.25,3/2/2021 7:30,Birch,2,3/2/2021 7:31,Alder,1,10,Subscriber,94107",
]

# An unparsable duration, a bad date, a missing bike, an overflowing total, a
# quoted comma and a short row.
DIRTY_LINES = [
    TRIP_HEADER,
    "7,oops,3/3/2021 8:00,Alder,1,3/3/2021 8:05,Birch,2,9,Customer,94107",
    "8,999,not a date,Alder,1,3/3/2021 8:05,Birch,2,9,Customer,94107",
    "9,500,3/4/2021 8:00,Alder,1,3/4/2021 8:08,Birch,2,,Customer,94107",
    "10,100,3/4/2021 9:00,Alder,1,3/4/2021 9:01,Birch,2,11,Customer,94107",
    "11,3000000000,3/5/2021 8:00,Alder,1,3/5/2021 8:05,Birch,2,12,Customer,94107",
    '12,45,3/6/2021 8:00,"Elm, North",4,3/6/2021 8:01,Birch,2,13,Customer,94107',
    "13,10,3/7/2021 8:00",
]

# Lines a file scan must treat carefully: blank lines, a header repeated inside
# the file, a line written twice, an extra field, seconds, a two-digit year,
# February 30, padded and text bike ids, Unicode and spaces kept as typed.
ODD_LINES = [
    TRIP_HEADER,
    "20,100,3/8/2021 8:00,Île Verte,5,3/8/2021 8:10, Birch ,2,0606,Subscriber, 02134",
    "",
    TRIP_HEADER,
    "21,200,3/8/2021 8:00:00,Alder,1,3/8/2021 8:10,Birch,2,606,Subscriber,02134",
    "22,50,2/30/2021 8:00,Alder,1,3/8/2021 8:10,Birch,2,606,Customer,02134-1234",
    "23,70,3/8/21 8:00,Alder,1,3/8/21 8:10,Birch,2,B-606,Customer,nil",
    "24,80,3/8/2021 9:00,Alder,1,3/8/2021 9:10,Birch,2,606,Customer,02134,extra",
    "24,80,3/8/2021 9:00,Alder,1,3/8/2021 9:10,Birch,2,606,Customer,02134,extra",
    "25,12s,3/8/2021 9:30,Nørrebro,7,3/8/2021 9:40,Birch,2,606,Customer,1017 QW",
    "26,-5.5,3/8/2021 23:59,Alder,1,3/9/2021 0:10,Birch,2,606,Customer,",
    "   ",
]
