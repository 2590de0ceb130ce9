SELECT fullvisitorid, visitid, date, totals.totalTransactionRevenue / 1e6 AS revenue FROM web_sessions
