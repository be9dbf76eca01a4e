-- A lossless CSV round trip returns the labelled log unchanged.
SELECT ip, time, method, path, status, size, referrer, user_agent, anomalous, category FROM labelled_requests
