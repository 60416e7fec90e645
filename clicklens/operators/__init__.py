"""DataFrame → DataFrame operators of the batch reports and the ad-click job."""
