"""Model configurations. All also use degree-2 polynomial features of age, minutes and height."""

from rallyframe.ml.elastic_net import ElasticNet
from rallyframe.ml.forest import RandomForest
from rallyframe.ml.linear import LinearRegression, RidgeRegression
from rallyframe.ml.neighbours import NearestNeighbours
from rallyframe.ml.network import NeuralNetwork
from rallyframe.ml.sgd import SGDRegression

OPPONENT_TYPE_CATEGORIES = ("name", "surface", "tourney_level", "classe", "cluster")
OPPONENT_CATEGORIES = ("name", "surface", "tourney_level", "classe", "advers")
ACE_CATEGORIES = ("name", "surface", "tourney_level", "advers")
SET_CATEGORIES = ("name", "surface", "advers")

# Production models.
ACE_FOREST = RandomForest("ace", OPPONENT_TYPE_CATEGORIES, trees=20, max_depth=100)
WIN_NETWORK = NeuralNetwork(
    "win", OPPONENT_CATEGORIES, hidden_units=10, activation="tanh", alpha=0.001
)
SET_COUNT_SGD = SGDRegression("nb_set", OPPONENT_TYPE_CATEGORIES)

# Experiments on the rivalry training set.
ACE_EXPERIMENT = RandomForest("ace", ACE_CATEGORIES, trees=20, max_depth=100)
SET_EXPERIMENT = RandomForest("nb_set", SET_CATEGORIES, trees=200, max_depth=200)
SET_COUNT_MODELS = {
    "linear": LinearRegression("nb_set", SET_CATEGORIES),
    "network": NeuralNetwork("nb_set", SET_CATEGORIES),
    "ridge": RidgeRegression("nb_set", SET_CATEGORIES),
    "sgd": SGDRegression("nb_set", SET_CATEGORIES),
    "knn": NearestNeighbours("nb_set", SET_CATEGORIES, neighbours=4),
    "forest": RandomForest("nb_set", SET_CATEGORIES, trees=20),
}

# Hyperparameter grid for each model in the tuning job.
SET_COUNT_CANDIDATES = {
    "forest": {
        min_leaf: RandomForest("nb_set", SET_CATEGORIES, min_leaf=min_leaf)
        for min_leaf in (1, 8)
    },
    "knn": {k: NearestNeighbours("nb_set", SET_CATEGORIES, k) for k in (4, 16)},
    "elastic_net": {
        penalty: ElasticNet("nb_set", SET_CATEGORIES, penalty)
        for penalty in (0.0001, 0.001, 0.01)
    },
}

# Used to score streaming requests.
SET_COUNT_RIDGE = LinearRegression("nb_set", SET_CATEGORIES, alpha=1.0)
