-- The stored blacklist merged with new bans equals the blacklist over the whole log.
{{ad_blacklist}}
