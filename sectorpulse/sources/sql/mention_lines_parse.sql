SELECT file_path, line_no, globaleventid, f[2] AS eventtimedate, f[3] AS mentiontimedate, f[4] AS mentiontype,
    f[5] AS mentionsourcename, f[6] AS mentionidentifier, f[7] AS sentenceid, f[8] AS actor1charoffset,
    f[9] AS actor2charoffset, f[10] AS actioncharoffset, f[11] AS inrawtext, confidence, f[13] AS mentiondoclen,
    f[14] AS mentiondoctone, f[15] AS mentiondoctranslationinfo, f[16] AS extras
FROM mention_records
