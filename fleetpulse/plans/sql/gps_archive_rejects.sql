SELECT reason, chehao, gpsshijian_, weidu, jingdu, sudu, xianlu, zhandianmingcheng, jiashiyuan
FROM archive_classified WHERE reason IS NOT NULL
