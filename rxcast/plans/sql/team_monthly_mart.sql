-- uses: silver, team_mart
SELECT * FROM team_mart
