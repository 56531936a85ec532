SELECT file_path, line_no, w[1] AS globaleventid, w[2] AS sqldate, w[3] AS monthyear, w[4] AS year,
    w[5] AS fractiondate, w[6] AS actor1code, w[7] AS actor1name, w[8] AS actor1countrycode,
    w[9] AS actor1knowngroupcode, w[10] AS actor1ethniccode, w[11] AS actor1religion1code,
    w[12] AS actor1religion2code, w[13] AS actor1type1code, w[14] AS actor1type2code, w[15] AS actor1type3code,
    w[16] AS actor2code, w[17] AS actor2name, w[18] AS actor2countrycode, w[19] AS actor2knowngroupcode,
    w[20] AS actor2ethniccode, w[21] AS actor2religion1code, w[22] AS actor2religion2code, w[23] AS actor2type1code,
    w[24] AS actor2type2code, w[25] AS actor2type3code, w[26] AS isrootevent, w[27] AS eventcode,
    w[28] AS eventbasecode, w[29] AS eventrootcode, w[30] AS quadclass, w[31]::DOUBLE AS goldsteinscale,
    w[32] AS nummentions, w[33] AS numsources, w[34] AS numarticles, w[35] AS avgtone, w[36] AS actor1geo_type,
    w[37] AS actor1geo_fullname, w[38] AS actor1geo_countrycode, w[39] AS actor1geo_adm1code,
    w[40] AS actor1geo_adm2code, w[41] AS actor1geo_lat, w[42] AS actor1geo_long, w[43] AS actor1geo_featureid,
    w[44] AS actor2geo_type, w[45] AS actor2geo_fullname, w[46] AS actor2geo_countrycode, w[47] AS actor2geo_adm1code,
    w[48] AS actor2geo_adm2code, w[49] AS actor2geo_lat, w[50] AS actor2geo_long, w[51] AS actor2geo_featureid,
    w[52] AS actiongeo_type, w[53] AS actiongeo_fullname, w[54] AS actiongeo_countrycode, w[55] AS actiongeo_adm1code,
    w[56] AS actiongeo_adm2code, w[57] AS actiongeo_lat, w[58] AS actiongeo_long, w[59] AS actiongeo_featureid,
    w[60] AS dateadded, w[61] AS sourceurl
FROM (
    SELECT *, if(len(f) = 61, f, f[1:39] || [NULL] || f[40:46] || [NULL] || f[47:53] || [NULL] || f[54:58]) AS w
    FROM event_records
)
